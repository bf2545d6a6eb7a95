"""Archive stale rows to keep the live history table small."""

from datetime import datetime

from pyspark.sql import functions as F

from offerlake.functions.times import timestamp_literal
from offerlake.history.current import current_offers
from offerlake.history.recent_window import VERSION_ID
from offerlake.history.table import HistoryTable
from offerlake.sources.scratch import Scratch


def archive_stale(
    history: HistoryTable, archive: HistoryTable, cutoff: datetime
) -> None:
    """Move rows last seen before `cutoff` to the archive, always retaining each item's current row.

    Rows are archived before they are deleted, and already archived rows are not appended again. If the job
    fails between the two writes, a rerun therefore completes the move without data loss or duplicates.
    """
    live = history.read()
    expired = live.filter(F.col("last_seen_at") < timestamp_literal(cutoff))
    with Scratch(history.spark) as scratch:
        stale = scratch.keep(
            expired.join(
                current_offers(live).select(VERSION_ID), VERSION_ID, "left_anti"
            )
        )
        archive.append(archive.absent(stale, VERSION_ID))
        history.replace(stale, None, VERSION_ID)
