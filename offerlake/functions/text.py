"""Unicode-aware text cleaning. Spark's built-in `trim` and a plain `\\s` miss non-breaking spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from offerlake.functions.columns import ColumnOrName

# The code points with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def empty_to_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether the text contains a non-whitespace character. Never null."""
    return F.coalesce(F.regexp_like(text, F.lit(r"(?U)\S")), F.lit(False))


def stripped(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, returning null if the result is empty."""
    return empty_to_null(F.btrim(text, F.lit(WHITE_SPACE)))


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Trim the text and collapse consecutive whitespace to one space, returning null if the result is empty."""
    return empty_to_null(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def normalize_case_and_whitespace(text: ColumnOrName) -> Column:
    """Lowercase the text and normalize its whitespace for comparison."""
    return normalize_whitespace(F.lower(text))


def normalize_unicode(text: ColumnOrName) -> Column:
    """Normalize to Unicode NFC. Spark has no built-in, so apply this UDF to distinct values rather than every row."""
    return F.pandas_udf(lambda values: values.str.normalize("NFC"), "string")(text)


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase alphanumeric words, preserving order."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0),
        lambda word: F.lower(word),
    )
