"""Parse listing pages into rows of raw card fields."""

import re
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.markup import Field, extract_card_fields
from offerlake.operators.ranking import drop_copies
from offerlake.operators.skew import ensure_min_partitions
from offerlake.schemas import CARD_ID

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
PAGE_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class Selectors:
    """CSS selectors for offer cards and their fields. The defaults use the marketplace's class names."""

    card: str = ".poly-card"
    title: str = "a.poly-component__title"
    price_fraction: str = ".poly-price__current .andes-money-amount__fraction"
    price_cents: str = ".poly-price__current .andes-money-amount__cents"
    previous_fraction: str = (
        ".andes-money-amount--previous .andes-money-amount__fraction"
    )
    previous_cents: str = ".andes-money-amount--previous .andes-money-amount__cents"
    seller: str = ".poly-component__seller"
    image: str = "img.poly-component__picture"
    highlight: str = ".poly-component__highlight"
    countdown: str = ".poly-highlight-countdown__text"

    def fields(self) -> dict[str, Field]:
        return {
            "title": Field(self.title),
            "url": Field(self.title, "href"),
            "price_fraction": Field(self.price_fraction),
            "price_cents": Field(self.price_cents),
            "previous_fraction": Field(self.previous_fraction),
            "previous_cents": Field(self.previous_cents),
            "seller": Field(self.seller),
            "image_data_src": Field(self.image, "data-src"),
            "image_src": Field(self.image, "src"),
            "highlight": Field(self.highlight),
            "countdown": Field(self.countdown),
        }

    def cards(self, html: str = "html") -> Column:
        """Extract a page's cards as an array of structs."""
        return extract_card_fields(html, self.card, self.fields())

    def accepting(self, class_renames: Mapping[str, str]) -> Self:
        """Return a copy of these selectors that matches both the old and new name of each renamed CSS class."""

        def extend_selector(selector: str) -> str:
            paths = [path.strip() for path in selector.split(",")]
            for old, new in class_renames.items():
                paths += [
                    re.sub(rf"\.{re.escape(old)}(?![\w-])", f".{new}", path)
                    for path in paths
                ]
            return ", ".join(dict.fromkeys(paths))

        return type(self)(
            **{
                name: extend_selector(selector)
                for name, selector in asdict(self).items()
            }
        )


DEFAULT_SELECTORS = Selectors()


def prepare_pages_for_parsing(pages: DataFrame) -> DataFrame:
    """Partition pages across all cores and cap Arrow batches at a few megabytes. Larger pages are not split.

    A Python worker holds several batches and their cards in memory, and Spark's default batches reach 64 MB.
    Batch size is a session-wide config, so the value set here outlives this call. An existing value is preserved.
    """
    conf = pages.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, PAGE_BATCH_BYTES)
    return ensure_min_partitions(pages)


def read_cards(pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS) -> DataFrame:
    """Return one row per card with its page columns; a page with no cards yields a row with a null `card_index`.

    HTML bodies are parsed where they are read and then dropped. Duplicate pages are therefore parsed twice, which
    is much cheaper than shuffling every body to find them; callers deduplicate afterwards.
    """
    page_cols = [name for name in pages.columns if name != "html"]
    cards = F.posexplode_outer(selectors.cards()).alias("card_index", "card")
    return (
        prepare_pages_for_parsing(pages)
        .select(*page_cols, cards)
        .select(*page_cols, "card_index", "card.*")
    )


def extract_cards(
    pages: DataFrame, selectors: Selectors = DEFAULT_SELECTORS
) -> DataFrame:
    """Extract deduplicated cards as raw strings, indexed from 0 in document order."""
    return (
        read_cards(pages, selectors)
        .filter("card_index IS NOT NULL")
        .transform(drop_copies, CARD_ID)
    )
