"""DataFrame and column helpers shared by the corpus operators."""

import json
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda, where
    it would be re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def clean_text_column(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def pack_row() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Reverse `pack_row` and append `result_cols`, replacing any input columns with the same names."""
    result_names = {name.lower() for name in result_cols}
    input_cols = [
        F.col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(*input_cols, *result_cols)


def inline_integer_table(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[int]]
) -> DataFrame:
    """Embed a small integer table in the query plan so that reading it does not start a Python worker."""
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    fields = ", ".join(f"{name}: bigint" for name in columns)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction to avoid rounding errors for sets exactly at the threshold."""
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)
