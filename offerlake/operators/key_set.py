"""Look up a batch's keys in a table that may be far larger than the batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.operators.skew import lookup_join

LISTED_KEYS = 500


class KeySet:
    """The distinct keys of a batch, used to filter other tables.

    Up to `LISTED_KEYS` keys are collected and pushed down as an IN predicate, so Parquet Bloom filters and
    page indexes can skip non-matching data. Larger key sets use a semi join, with the same result.
    """

    def __init__(self, batch: DataFrame, key: str):
        self._key = key
        self._keys = batch.select(key).distinct()
        key_rows = self._keys.take(LISTED_KEYS + 1)
        self._listed = (
            F.col(key).isin([row[0] for row in key_rows])
            if len(key_rows) <= LISTED_KEYS
            else None
        )

    def filter(self, df: DataFrame, spread: Sequence[str] = ()) -> DataFrame:
        """Return rows whose key is in the set. For skewed keys, `spread` lists salt columns that vary within a key."""
        if self._listed is not None:
            return df.filter(self._listed)
        if spread:
            return lookup_join(df, self._keys, [self._key], spread, "left_semi")
        return df.join(self._keys, self._key, "left_semi")
