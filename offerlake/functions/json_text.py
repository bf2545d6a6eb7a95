"""Strict JSON Lines parsing with Spark's built-in parser.

By default, `from_json` ignores trailing content after the first value, accepts single quotes, and parses
unquoted numbers as doubles, which loses precision on prices. These expressions work around all three issues.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from offerlake.functions.columns import ColumnOrName
from offerlake.schemas import TEXT, optional

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A Unicode noncharacter, reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0"

# A quote after a word character is neither escaped nor an opening quote, so it closes a key if a colon follows.
_NUMBER_AFTER_KEY = r'"(?<=\w")\s*+:\s*+(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}])'


def parse_json_object(line: ColumnOrName, fields: Sequence[str]) -> Column:
    """Parse `fields` into a struct of strings, or return null unless the line is exactly one JSON object."""
    # Wrap the line in an array and append a sentinel. The sentinel is parsed as the second element
    # only if the line contains exactly one value with no trailing content.
    wrapped = F.concat(F.lit("["), line, F.lit(f',{{"{_NUMBER_MARKER}":""}}]'))
    parsed = F.from_json(
        wrapped,
        ArrayType(StructType(optional(TEXT, *fields, _NUMBER_MARKER))),
        _STRICT_JSON_OPTIONS,
    )
    return F.transform(
        F.array(parsed),
        lambda values: F.when(
            F.get(values, 1)[_NUMBER_MARKER].isNotNull(), F.get(values, 0)
        ),
    )[0]


def mark_numbers(line: ColumnOrName) -> Column:
    """Rewrite numeric fields as marker-prefixed strings so they are parsed without loss of precision."""
    return F.regexp_replace(line, _NUMBER_AFTER_KEY, f'":"{_NUMBER_MARKER}$1"')


def is_marked_number(value: Column) -> Column:
    """Check whether a field was an unquoted number before `mark_numbers` was applied."""
    return value.startswith(_NUMBER_MARKER)


def strip_number_marker(value: Column) -> Column:
    return F.ltrim(value, F.lit(_NUMBER_MARKER))
