"""Column expressions that parse a card's raw strings into offer fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.columns import ColumnOrName
from offerlake.functions.text import empty_to_null, normalize_whitespace, stripped


@dataclass(frozen=True)
class IdPatterns:
    """Regular expressions for extracting IDs from a marketplace's URLs. The first capture group is the ID.

    The `items` patterns are tried in order: by default, the catalogue ID and then the listing ID.
    """

    items: Sequence[str] = (r"/p/(MLB\d+)", r"(MLB-\d{6,})")
    feed_category: str = r"[?&]category=(MLB\d+)"


DEFAULT_ID_PATTERNS = IdPatterns()
LISTING_PREFIX = "MLB-"

# The keyword that identifies a promotion badge, and the default label for a discount without a badge.
PROMOTION_WORD = "OFERTA"
DEFAULT_BADGE = "COMUM"


def _extract_group(text: ColumnOrName, pattern: str) -> Column:
    return empty_to_null(F.regexp_extract(text, pattern, 1))


def item_id(url: ColumnOrName, ids: IdPatterns = DEFAULT_ID_PATTERNS) -> Column:
    """Extract the first matching ID from a URL. Catalogue and listing IDs with the same digits are different items."""
    return F.coalesce(*[_extract_group(url, pattern) for pattern in ids.items])


def feed_category(
    source: ColumnOrName, ids: IdPatterns = DEFAULT_ID_PATTERNS
) -> Column:
    return _extract_group(source, ids.feed_category)


def seller_name(text: ColumnOrName) -> Column:
    """Return the seller name without the "Por " ("by") prefix."""
    return stripped(F.regexp_replace(stripped(text), r"(?i)\Apor ", ""))


def image_url(lazy_source: ColumnOrName, source: ColumnOrName) -> Column:
    """Return the lazy-loaded image URL, falling back to `source`. Inline `data:` placeholders become null."""
    url = F.coalesce(empty_to_null(lazy_source), empty_to_null(source))
    return F.when(~url.startswith("data:"), url)


def promotion_type(*badges: ColumnOrName) -> Column:
    """Return the first promotion badge in uppercase, ignoring other badges such as "Best seller"."""
    labels = [F.upper(badge) for badge in badges]
    return normalize_whitespace(
        F.coalesce(*[F.when(label.contains(PROMOTION_WORD), label) for label in labels])
    )


def badge() -> Column:
    """Return the promotion type for reports, defaulting to `DEFAULT_BADGE`."""
    return F.coalesce("promotion_type", F.lit(DEFAULT_BADGE))
