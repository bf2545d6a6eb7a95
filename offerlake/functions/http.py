"""HTTP status classification for the collector. A null status indicates a transport error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Retryable statuses: rate limiting and temporary server errors.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)


def succeeded() -> Column:
    return F.coalesce(F.col("status").between(200, 299), F.lit(False))


def is_transient() -> Column:
    return F.coalesce(F.col("status").isin(*TRANSIENT_STATUSES), F.lit(True))
