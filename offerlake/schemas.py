"""Explicit schemas and key columns for all tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)

# Deduplication keys: rows can be delivered more than once, and rows that match on these columns are duplicates.
PAGE_ID = ["execution_id", "source_index", "page"]
CARD_ID = [*PAGE_ID, "card_index"]
ATTEMPT_ID = [*PAGE_ID, "attempt"]
LINE_ID = ["execution_id", "line_no"]


def required(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=False) for name in names]


def optional(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type, nullable=True) for name in names]


def required_names(schema: StructType) -> list[str]:
    return [field.name for field in schema if not field.nullable]


_RUN_FIELDS = required(TEXT, "execution_id") + required(
    TIMESTAMP, "run_ts", "landed_at"
)
_PAGE_FIELDS = (
    required(TEXT, "source")
    + required(INTEGER, "source_index", "page")
    + required(TIMESTAMP, "collected_at")
)

# A single promotion in the staging and interchange format.
OFFER = StructType(
    required(TEXT, "marketplace", "item_id", "url", "title")
    + required(MONEY, "price")
    + optional(MONEY, "original_price")
    + optional(DoubleType(), "discount_percent")
    + optional(TEXT, "seller", "image_url")
    + required(TEXT, "source", "currency", "category", "category_name")
    + optional(TEXT, "promotion_type")
    + required(TEXT, "dedupe_key", "execution_id")
    + required(TIMESTAMP, "collected_at")
)

# One row per marketplace, item and price, with the timestamps of its first and latest merge.
HISTORY = StructType(OFFER.fields + required(TIMESTAMP, "inserted_at", "last_seen_at"))

# The last fetch attempt for each listing page. A null status indicates a transport error.
PAGES = StructType(
    _RUN_FIELDS
    + _PAGE_FIELDS
    + optional(INTEGER, "status")
    + optional(TEXT, "final_url", "html")
)

CARD_FIELDS = [
    "title",
    "url",
    "price_fraction",
    "price_cents",
    "previous_fraction",
    "previous_cents",
    "seller",
    "image_data_src",
    "image_src",
    "highlight",
    "countdown",
]

# Offer cards as raw strings.
CARDS = StructType(
    _RUN_FIELDS
    + _PAGE_FIELDS
    + required(INTEGER, "card_index")
    + optional(TEXT, *CARD_FIELDS)
)

# Valid, typed offers before deduplication and the promotion filter.
SIGHTINGS = StructType(
    _RUN_FIELDS
    + _PAGE_FIELDS
    + required(INTEGER, "card_index")
    + required(TEXT, "marketplace", "item_id", "url", "title")
    + required(MONEY, "price")
    + optional(MONEY, "original_price")
    + optional(TEXT, "seller", "image_url")
    + required(TEXT, "currency", "category", "category_name")
    + optional(TEXT, "promotion_type")
)

# Each run's promotions, ready to merge, as typed rows and as JSON text.
STAGED_OFFERS = StructType(
    _RUN_FIELDS
    + required(INTEGER, "line_no")
    + [field for field in OFFER if field.name != "execution_id"]
)
STAGED_LINES = StructType(
    _RUN_FIELDS + required(INTEGER, "line_no") + required(TEXT, "line")
)

FETCH_ATTEMPTS = StructType(
    required(TEXT, "execution_id")
    + required(TIMESTAMP, "landed_at")
    + required(TEXT, "source")
    + required(INTEGER, "source_index", "page", "attempt")
    + required(TIMESTAMP, "started_at")
    + required(INTEGER, "duration_ms")
    + optional(INTEGER, "status")
    + optional(TEXT, "error_text")
)

LOGS = StructType(
    required(LongType(), "entry_id")
    + required(TIMESTAMP, "landed_at")
    + required(TEXT, "line")
)

ITEM_LABELS = StructType(
    required(TEXT, "item_id")
    + optional(TEXT, "checked_category")
    + required(BooleanType(), "held_out")
)

CATEGORIES = StructType(required(TEXT, "category", "category_name"))

TABLES = {
    "offer_pages": PAGES,
    "offer_cards": CARDS,
    "offer_sightings": SIGHTINGS,
    "staged_offers": STAGED_OFFERS,
    "staged_lines": STAGED_LINES,
    "price_history": HISTORY,
    "fetch_attempts": FETCH_ATTEMPTS,
    "collector_logs": LOGS,
    "item_labels": ITEM_LABELS,
    "feed_categories": CATEGORIES,
}
