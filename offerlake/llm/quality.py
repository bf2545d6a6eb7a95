"""Rule-based quality filtering, based on the heuristics of Rae et al. (2021), "Scaling Language Models".

A table of thresholds is compiled into a single column expression of built-in functions. Evaluating a corpus
is therefore one projection over its scan, with no shuffle and no Python worker.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.llm.frames import (
    SPACE,
    WORD,
    let,
    unpack_row,
    clean_text_column,
    pack_row,
)


class QualityRule(NamedTuple):
    """Inclusive `low` and `high` bounds on a measure, applied to texts of at least `from_words` words."""

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Short texts can fall below a minimum word ratio by chance, so those rules require at least 50 words.
RULES = (
    QualityRule("n_words", low=10),
    QualityRule("mean_word_length", low=3, high=10),
    QualityRule("symbol_ratio", high=0.1),
    QualityRule("letter_word_ratio", low=0.8, from_words=50),
    QualityRule("stop_word_ratio", low=0.02, from_words=50),
    QualityRule("repeat_word_ratio", high=0.2),
    QualityRule("dup_line_ratio", high=0.3),
    QualityRule("bullet_line_ratio", high=0.9),
    QualityRule("ellipsis_line_ratio", high=0.3),
)

# The most common function words in English, German, French, Spanish and Portuguese.
STOP_WORDS = tuple("""
    the of and to a in is that it for was with be have
    der die und den von zu das mit sich des auf ist nicht
    de la le et les en un du une que est pour dans
    el y los las se del por con no una para
    o os e do da em um uma com não
    """.split())

# Maps each ratio to its (numerator, denominator) count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_word_ratio": ("n_letter_words", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_COLUMNS = tuple(
    dict.fromkeys(
        name
        for numerator, denominator in RATIOS.values()
        for name in (denominator, numerator)
    )
)

SYMBOL = "[#*$%&|<>]"
BULLET = rf"^{SPACE}*+[-*•‣◦▪]"
ELLIPSIS = rf"(\.\.\.|…){SPACE}*+\z"
REPEAT_WINDOW = 5


def _repeated_starts(ngrams: Column) -> Column:
    """Return the start positions of duplicate n-grams in ascending order. `ngrams` must be sorted by `words`."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return (ngram.words == F.get(ngrams, index - 1).words) | (
            ngram.words == F.get(ngrams, index + 1).words
        )

    return F.sort_array(F.filter(ngrams, is_duplicate).start)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by n-grams at the given sorted start positions. Overlaps count once."""
    increments = F.transform(
        starts,
        lambda start, index: F.least(
            start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW)
        ),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in n-grams that occur more than once. Sorting keeps this fast on very long texts."""

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams,
            lambda ngram, start: F.struct(ngram.alias("words"), start.alias("start")),
        )
        n_covered = let(
            let(F.sort_array(indexed), _repeated_starts), _count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(ngrams)) < F.size(ngrams), n_covered
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1))
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(ngrams, count_from_ngrams)
    ).otherwise(0)


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    def count_matches(values: Column, pattern: str) -> Column:
        return F.size(F.filter(values, lambda value: value.rlike(pattern)))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
            "n_letter_words": count_matches(words, r"\p{L}"),
            "n_stop_words": F.size(
                F.filter(words, lambda word: F.lower(word).isin(*stop_words))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": count_matches(lines, BULLET),
            "n_ellipsis_lines": count_matches(lines, ELLIPSIS),
        }
        return F.struct(
            *(counts[name].cast("long").alias(name) for name in COUNT_COLUMNS)
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIOS:
        numerator, denominator = RATIOS[rule.measure]
        value = F.try_divide(counts[numerator], counts[denominator])
    elif rule.measure in COUNT_COLUMNS:
        value = counts[rule.measure]
    else:
        raise ValueError(
            f"unknown measure {rule.measure!r}; choose from {', '.join([*COUNT_COLUMNS, *RATIOS])}"
        )
    return (counts.n_words >= rule.from_words) & (
        (value < F.lit(rule.low)) | (value > F.lit(rule.high))
    )


def compile_rules(
    text: Column,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> Column:
    """Build a struct of `COUNT_COLUMNS`, `failed_rules` (measure names) and `kept` for a non-null text column."""

    def evaluate_rules(counts: Column) -> Column:
        violations = F.array(
            *(F.when(_violates_rule(rule, counts), rule.measure) for rule in rules)
        )
        fields = [counts[name].alias(name) for name in COUNT_COLUMNS]
        return let(
            F.array_compact(violations.cast("array<string>")),
            lambda failed: F.struct(
                *fields,
                failed.alias("failed_rules"),
                (F.size(failed) == 0).alias("kept"),
            ),
        )

    return let(_compute_counts(text, stop_words), evaluate_rules)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add `COUNT_COLUMNS`, `failed_rules` and `kept` to every row.

    Words are delimited by ASCII whitespace, and blank lines are ignored. Null text is treated as empty: all
    its counts are 0, and a ratio with a zero denominator violates no rule. Texts are never truncated. Rows
    are evaluated independently, so duplicates are preserved and nulls in other columns have no effect.
    Existing columns with the same names as the added ones are replaced.
    """
    evaluated = docs.select(
        pack_row(),
        compile_rules(clean_text_column(text_col), rules, stop_words).alias("verdict"),
    )
    return unpack_row(
        evaluated.select("row", "verdict.*"), *COUNT_COLUMNS, "failed_rules", "kept"
    )


def filter_quality_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`, with the input columns unchanged."""
    return docs.filter(
        compile_rules(clean_text_column(text_col), rules, stop_words).kept
    )
