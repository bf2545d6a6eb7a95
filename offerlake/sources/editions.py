"""Safe replacement of job outputs on rerun, either as a new version (edition) or by partition.

Overwriting a directory deletes its contents first, so a failed job would lose the existing data. Instead,
new files are staged under `_drafts`. Once the write completes, the old files are archived under
`_superseded` and the new ones are moved into place. Spark and other readers skip names that start with an
underscore, so reading the output directory directly never returns duplicates. Nothing is deleted.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from offerlake.sources.filesystem import Folder

_MARKER = "_PUBLISHED"
_SUPERSEDED = "_superseded"


def _list_published_editions(folder: Folder, prefix: str = "") -> list[str]:
    return [
        marker.removesuffix(f"/{_MARKER}")
        for marker in folder.matches(f"{prefix}edition=*/{_MARKER}")
    ]


def _find_latest_edition(folder: Folder) -> str | None:
    """Return the latest edition, falling back to `_superseded` if a job failed between archiving and publishing."""
    return max(
        _list_published_editions(folder)
        or _list_published_editions(folder, f"{_SUPERSEDED}/"),
        default=None,
    )


@contextmanager
def new_edition(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a full output. On success, publish it as the only `edition=N` in `path`."""
    folder = Folder(spark, path)
    staging_dir = f"_drafts/{uuid4().hex}"
    yield folder.path(staging_dir)
    folder.publish_text(f"{staging_dir}/{_MARKER}", "", draft=f"{staging_dir}/_draft")
    edition_number = int((_find_latest_edition(folder) or "=0").rpartition("=")[2]) + 1
    for edition in _list_published_editions(folder):
        folder.move(edition, f"{_SUPERSEDED}/{edition}")
    folder.move(staging_dir, f"edition={edition_number:08d}")


def current_edition(spark: SparkSession, path: str) -> str:
    folder = Folder(spark, path)
    if not (edition := _find_latest_edition(folder)):
        raise FileNotFoundError(f"nothing has been published in {path}")
    return folder.path(edition)


@contextmanager
def replacing_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> Iterator[str]:
    """Yield a write path for a dynamic partition overwrite: only the partitions written are replaced in `path`."""
    folder = Folder(spark, path)
    attempt_id = uuid4().hex
    if not folder.exists():
        yield folder.root
        return
    staging_folder = Folder(spark, folder.path(f"_drafts/{attempt_id}"))
    yield staging_folder.root
    for partition in staging_folder.matches(f"{partition_col}=*"):
        if folder.exists(partition):
            folder.move(partition, f"{_SUPERSEDED}/{attempt_id}/{partition}")
        folder.move(f"_drafts/{attempt_id}/{partition}", partition)


def superseded_outputs(spark: SparkSession, path: str) -> list[str]:
    """List an output's staging and superseded directories, which are safe to delete once no job is using it."""
    folder = Folder(spark, path)
    return [
        folder.path(name) for name in folder.matches(f"{{_drafts,{_SUPERSEDED}}}/*")
    ]
