"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016, "HeLI").

A word seen in any language's training data is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known character n-grams. The predicted language
is the one with the highest mean score over all words in the text. The model is fitted on a bounded sample
and broadcast, so prediction is a map-only operation.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake.llm.arrays import (
    dictionary_encode_words,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_slices,
)
from offerlake.llm.frames import unpack_row, clean_text_column, pack_row
from offerlake.sources.scratch import Scratch, materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
MAX_NGRAM_LENGTH = 5
# Default relative frequency for a word or n-gram that was not seen in a language.
UNSEEN_FREQUENCY = 1e-8
MAX_LANGUAGES = 2_000
MAX_FEATURES = 20_000_000

NON_LETTER_PATTERN = r"[^\p{L}\p{M}]+"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode lowercased runs of letters. The expensive regex runs only once per distinct token."""
    tokens, token_codes, token_offsets = dictionary_encode_words(
        pc.ascii_split_whitespace(texts)
    )
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens), NON_LETTER_PATTERN, " "
    )
    words, codes, offsets = dictionary_encode_words(
        pc.ascii_split_whitespace(normalized)
    )
    lengths = np.diff(offsets)[token_codes]
    return (
        words,
        codes[concat_ranges(offsets[token_codes], lengths)],
        lengths_to_offsets(lengths)[token_offsets],
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for texts in text_slices(
                [batch["text"].filter(pc.equal(batch["lang"], language))]
            ):
                words, codes, _ = _tokenize(texts)
                counts = np.bincount(codes, minlength=len(words))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(words)),
                        "word": words,
                        "count": counts,
                    }
                )


def _sample_by_language(
    labelled: DataFrame, max_documents: int, max_bytes: int, scratch: Scratch
) -> DataFrame:
    """Sample each language by hashing its texts into `max_documents` buckets and taking each bucket's minimum hash.

    This only aggregates hashes and lengths, so even the largest language is never ranked in a single task.
    """
    hashed = labelled.withColumn("draw", F.xxhash64("text"))
    buckets = hashed.groupBy("lang", F.pmod("draw", F.lit(max_documents)).alias("slot"))
    candidates = scratch.keep(
        buckets.agg(
            F.min("draw").alias("draw"),
            F.min_by(F.octet_length("text"), "draw").alias("size"),
        )
    )
    n_languages = candidates.select("lang").distinct().count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} different labels are too many to be languages")
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("lang").orderBy("slot")
    ) - F.col("size")
    sampled = candidates.withColumn("before", preceding_bytes).where(
        F.col("before") * n_languages < max_bytes
    )
    return (
        hashed.join(F.broadcast(sampled.select("lang", "draw")), ["lang", "draw"])
        .select("lang", "text")
        .distinct()
    )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 1000,
    max_bytes: int = 8 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Fit the model and return a table of `lang`, `gram_length` (0 for a word), `feature` and `log_frequency`.

    Training uses a sample of complete texts: at most `max_documents` distinct texts per language, stopping
    once a language reaches its equal share of `max_bytes`. No features are pruned. Rows with a null label
    or null or empty text are ignored, and duplicate texts count once.
    """
    labelled = docs.select(
        F.col(lang_col).cast("string").alias("lang"),
        clean_text_column(text_col).alias("text"),
    )
    with Scratch(docs.sparkSession) as scratch:
        sample = _sample_by_language(
            labelled.where("lang IS NOT NULL AND text != ''"),
            max_documents,
            max_bytes,
            scratch,
        )
        partial_counts = sample.mapInArrow(
            _count_words, "lang string, word string, count long"
        )
        word_counts = scratch.keep(
            partial_counts.groupBy("lang", "word").agg(F.sum("count").alias("count"))
        )
        ngram_counts = (
            word_counts.selectExpr(
                "lang", "count", "split(concat(' ', word, ' '), '') AS letters"
            )
            .selectExpr(
                "*",
                f"explode(sequence(1, least({MAX_NGRAM_LENGTH}, size(letters)))) AS gram_length",
            )
            .selectExpr(
                "*", "explode(sequence(1, size(letters) - gram_length + 1)) AS start"
            )
            .selectExpr(
                "lang",
                "gram_length",
                "concat_ws('', slice(letters, start, gram_length)) AS feature",
                "count",
            )
            .where("feature != ' '")
            .groupBy("lang", "gram_length", "feature")
            .agg(F.sum("count").alias("count"))
        )
        counts = ngram_counts.unionByName(
            word_counts.selectExpr(
                "lang", f"{WHOLE_WORD} AS gram_length", "word AS feature", "count"
            )
        )
        totals = counts.groupBy("lang", "gram_length").agg(
            F.sum("count").alias("total")
        )
        return materialize(
            counts.join(F.broadcast(totals), ["lang", "gram_length"]).selectExpr(
                "lang", "gram_length", "feature", "ln(count / total) AS log_frequency"
            )
        )


class _SubstringHasher:
    """Compute a 64-bit polynomial hash of any substring of the input texts in constant time using prefix sums."""

    def __init__(self, texts: pa.Array):
        self.lengths = pc.utf8_length(texts).to_numpy()
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        code_points = np.frombuffer(
            flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        inverse = np.uint64(pow(int(HASH_MULTIPLIER), -1, 2**64))
        self._undo = np.cumprod(np.full(len(code_points), inverse))
        self._sums = np.cumsum(
            np.append(
                np.uint64(0),
                code_points * np.cumprod(np.full(len(code_points), HASH_MULTIPLIER)),
            )
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._undo[starts]


def _model_arrays(model: DataFrame) -> dict:
    """Build the `_Scorer` arguments: the languages and, per feature type, hashes and a sparse matrix of gains."""
    if (n_features := model.count()) > MAX_FEATURES:
        raise ValueError(
            f"a model of {n_features} features is too large to broadcast; fit it on fewer bytes"
        )
    table = model.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    tables = {}
    for gram_length in range(MAX_NGRAM_LENGTH + 1):
        features = table.filter(pc.field("gram_length") == gram_length)
        hasher = _SubstringHasher(features["feature"].combine_chunks())
        hashes = hasher.hashes(hasher.starts, hasher.lengths)
        lang_ids = pc.index_in(
            features["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        gains = np.maximum(
            features["log_frequency"].to_numpy() - np.log(UNSEEN_FREQUENCY), 0
        )
        order = np.lexsort((lang_ids, hashes))
        unique_hashes, lang_counts = np.unique(hashes, return_counts=True)
        tables[gram_length] = (
            unique_hashes,
            lengths_to_offsets(lang_counts),
            lang_ids[order].astype("i2"),
            gains[order].astype("f4"),
        )
    return {"languages": languages, "tables": tables}


class _Scorer:
    """Score texts by log-frequency gain over an unseen feature, so a feature only updates languages that have it."""

    def __init__(self, languages: list[str], tables: dict[int, tuple[np.ndarray, ...]]):
        self._names = pa.array([*languages, UNDETERMINED])
        self._languages = len(languages)
        self._tables = {
            length: (pd.Index(hashes), *csr_arrays)
            for length, (hashes, *csr_arrays) in tables.items()
        }

    def _word_gains(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's gain per language and a mask of the words that matched any model feature."""
        gains = np.zeros((self._languages, len(words)), np.float32)
        is_known = np.zeros(len(words), bool)

        def accumulate_gains(
            gram_length: int, hashes: np.ndarray, word_ids: np.ndarray
        ) -> None:
            index, offsets, lang_ids, values = self._tables[gram_length]
            feature_ids = index.get_indexer(hashes)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            lengths = offsets[feature_ids + 1] - offsets[feature_ids]
            entries = concat_ranges(offsets[feature_ids], lengths)
            match_counts = np.repeat(np.bincount(word_ids)[word_ids], lengths).astype(
                np.float32
            )
            flat_indices = lang_ids[entries].astype(np.int64) * len(words) + np.repeat(
                word_ids, lengths
            )
            np.add.at(gains.ravel(), flat_indices, values[entries] / match_counts)
            is_known[word_ids] = True

        hasher = _SubstringHasher(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), " ", "")
        )
        accumulate_gains(
            WHOLE_WORD,
            hasher.hashes(hasher.starts + 1, hasher.lengths - 2),
            np.arange(len(words)),
        )
        for gram_length in range(MAX_NGRAM_LENGTH, 0, -1):
            unknown_ids = np.flatnonzero(~is_known & (hasher.lengths >= gram_length))
            ngram_counts = hasher.lengths[unknown_ids] - gram_length + 1
            starts = concat_ranges(hasher.starts[unknown_ids], ngram_counts)
            accumulate_gains(
                gram_length,
                hasher.hashes(starts, gram_length),
                np.repeat(unknown_ids, ngram_counts),
            )
        return gains, is_known

    def predict(self, texts: pa.Array) -> pa.StructArray:
        lang_ids = np.full(len(texts), self._languages)
        scores = np.zeros(len(texts))
        if self._languages:
            words, codes, offsets = _tokenize(texts)
            gains, is_known = self._word_gains(words)
            n_words = np.maximum(np.diff(offsets), 1)
            means = (
                np.array([row_sums(lang_gains[codes], offsets) for lang_gains in gains])
                / n_words
            )
            confidence = (
                row_sums(is_known[codes], offsets)
                / n_words
                / np.exp(means - means.max(axis=0)).sum(axis=0)
            )
            has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            lang_ids[has_letters], scores[has_letters] = (
                means.argmax(axis=0)[has_letters],
                confidence[has_letters],
            )
        return pa.StructArray.from_arrays(
            [self._names.take(lang_ids), pa.array(scores)], ["lang_pred", "score"]
        )


def _predict_languages(docs: DataFrame, model: DataFrame, text_col: str) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(_model_arrays(model))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Scorer(**broadcast_model.value).predict, text_slices(batches))

    # Mark the UDF nondeterministic so the optimizer does not copy it into filters and score each text twice.
    prediction = predict.asNondeterministic()(clean_text_column(text_col))
    return docs.select(pack_row(), prediction.alias("guess")).select("row", "guess.*")


def identify_languages(
    docs: DataFrame, model: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, based only on each row's full text.

    The score is the predicted language's probability for an average word, multiplied by the fraction of
    words with at least one known letter. It is low for mixed-language texts and 0 for an unknown script.
    Ties go to the language that sorts first. The result is `und` with score 0 if the text is null, has no
    letters, or the model is empty. Rows are scored independently, and existing output columns are replaced.
    """
    return unpack_row(_predict_languages(docs, model, text_col), "lang_pred", "score")


def filter_identified_documents(
    docs: DataFrame,
    model: DataFrame,
    min_score: float = 0.3,
    languages: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return the unmodified rows predicted as one of `languages` (default: any in the model) with at least `min_score`."""
    is_target_language = (
        F.col("lang_pred") != UNDETERMINED
        if languages is None
        else F.col("lang_pred").isin(languages)
    )
    return unpack_row(
        _predict_languages(docs, model, text_col).where(
            is_target_language & (F.col("score") >= min_score)
        )
    )
