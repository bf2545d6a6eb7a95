"""Read the listing pages landed by a collector."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.schemas import PAGES
from offerlake.sources.tables import read_landed

# Default feed categories, mapped to their display names.
DEFAULT_CATEGORIES = {
    "MLB1051": "Celulares e Telefones",
    "MLB1648": "Informática",
    "MLB5726": "Eletrodomésticos",
}
LISTING_URL = "https://www.vitrine.example/ofertas"
DEFAULT_SOURCES = tuple(
    f"{LISTING_URL}?category={category}" for category in DEFAULT_CATEGORIES
)

DEFAULT_MAX_PAGES = 5
MAX_PAGES_LIMIT = 10


def check_max_pages(max_pages: int) -> int:
    if not 1 <= max_pages <= MAX_PAGES_LIMIT:
        raise ValueError(
            f"max_pages must be from 1 to {MAX_PAGES_LIMIT}, not {max_pages}"
        )
    return max_pages


def scan_pages(
    spark: SparkSession,
    path: str,
    sources: Sequence[str] | None = None,
    max_pages: int | None = None,
) -> DataFrame:
    """Read archived pages filtered by source and page number, by default the first five of each default feed.

    Both filters are pushed down to the Parquet scan. Duplicate deliveries are kept: deduplication is much
    cheaper once the required fields have been extracted from the page bodies.
    """
    source_filter = F.col("source").isin(*(sources or DEFAULT_SOURCES))
    page_filter = F.col("page").between(
        1, check_max_pages(max_pages or DEFAULT_MAX_PAGES)
    )
    return read_landed(spark, path, PAGES).filter(source_filter & page_filter)
