"""Mergeable aggregates: applying the same function to partial results gives the overall result."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from offerlake.functions.columns import ColumnOrName, as_column


class Measure(NamedTuple):
    fold: Callable[[ColumnOrName], Column]
    value: Column


def min_measure(value: ColumnOrName) -> Measure:
    return Measure(F.min, as_column(value))


def max_measure(value: ColumnOrName) -> Measure:
    return Measure(F.max, as_column(value))


def latest(*columns: ColumnOrName) -> Measure:
    """Return a measure that selects the latest row's columns as a struct. List the ordering columns first."""
    return max_measure(F.struct(*columns))


def total(value: ColumnOrName) -> Measure:
    """Return a measure that sums integers or counts true values. Like all measures, it is null on empty input."""
    return Measure(F.sum, as_column(value).cast("long"))


def row_count() -> Measure:
    return total(F.lit(1))


def values(measures: Mapping[str, Measure]) -> dict[str, Column]:
    """Return each measure's per-row input expression, keyed by measure name."""
    return {name: measure.value for name, measure in measures.items()}


def agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    """Build an aggregate expression for each measure over the column of the same name."""
    return [measure.fold(name).alias(name) for name, measure in measures.items()]


def window_agg_exprs(
    measures: Mapping[str, Measure], window: WindowSpec
) -> dict[str, Column]:
    """Build a window aggregate expression for each measure over the column of the same name."""
    return {name: measure.fold(name).over(window) for name, measure in measures.items()}
