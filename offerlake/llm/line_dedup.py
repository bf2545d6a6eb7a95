"""Remove near-duplicate lines across the corpus using an exact set-similarity join.

The join follows Xiao et al. (2008), "Efficient Similarity Joins for Near Duplicate Detection". Each line's
tokens are sorted by ascending frequency. Two lines can only be similar if their prefixes share a token, their
lengths are close, and enough tokens follow the shared one. A parity bitmap (Sandes et al., 2020) prunes
most remaining pairs, so text is fetched only for the few candidates that need verification. None of the
filters produces false negatives. Only built-in functions are used, unless `use_arrow` delegates filtering
to the cheaper implementation in `line_filters`.

Texts are tokenized once into 32-bit hashes, which are used for both counting and filtering.
Each line keeps one hash per distinct word, so hash collisions can add candidates but never drop a match.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlake.functions.columns import any_of
from offerlake.llm import line_filters
from offerlake.llm.frames import (
    SPACE,
    WORD,
    threshold_to_fraction,
    let,
    unpack_row,
    clean_text_column,
    pack_row,
)
from offerlake.llm.joins import (
    broadcast_if_small,
    salt_hot_keys,
    salted_join,
    replicate_across_salts,
)
from offerlake.llm.work_tables import WorkTables
from offerlake.operators.ranking import drop_copies, first_per_group
from offerlake.sources.scratch import Scratch, materialize

NUM_COUNTERS = 1 << 20
# A token is common if it exceeds this fraction of all tokens or occurs in more than `MAX_LIST_LENGTH` lines.
COMMON_SHARE = 2**-16
MAX_LIST_LENGTH = 1_000_000
# Lines with more tokens than this would saturate one bitmap, so a second bitmap covers half of their tokens.
LONG_LINE_THRESHOLD = 80

SIGNATURE_COLUMNS = ("line", "size", "bits", "half_bits")


def _distinct_words(line: Column) -> Column:
    """Return the distinct lowercased words. Lines delimited only by spaces use a faster, non-regex split."""
    needs_regex = any_of(line.contains(char) for char in "\t\v\f\r")
    lowercased = F.lower(line)
    return F.array_except(
        F.when(needs_regex, F.split(lowercased, SPACE)).otherwise(
            F.split(lowercased, " ")
        ),
        F.array(F.lit("")),
    )


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return the first occurrence (`place`) and token `hashes` of each distinct non-blank line."""
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "content")
    )
    hashed = lines.filter("content != ''").select(
        F.xxhash64("content").alias("digest"),
        F.xxhash64(F.lit(1), "content").alias("second_digest"),
        F.struct("doc", "line_no").alias("place"),
        F.transform(_distinct_words(lines.content), lambda word: F.hash(word)).alias(
            "hashes"
        ),
    )
    first_occurrences = first_per_group(hashed, ["digest", "second_digest"], ["place"])
    return first_occurrences.filter(F.size("hashes") > 0).select("place", "hashes")


def _counter_shift(counters: int) -> int:
    """Return the right shift that maps a 32-bit token hash to its counter index."""
    if not 2 <= counters <= 1 << 24 or counters.bit_count() != 1:
        raise ValueError(
            f"counters must be a power of two from 2 to 2**24, not {counters}"
        )
    return 33 - counters.bit_length()


def _rarity_order(lines: DataFrame, shift: int) -> Column:
    """Return a fixed-size array of one XOR mask per counter, followed by the number of rare counters.

    Tokens are hashed into a fixed number of counters, allowing a map-side lookup instead of a join per
    token. Collisions only make the frequency order approximate, and any fixed order keeps the join exact.
    Each mask replaces a hash's leading bits with its counter's rank, producing keys that sort rarest first.
    """
    counters = 1 << (32 - shift)
    tokens = lines.select(F.explode("hashes").alias("hash"))
    counts = tokens.groupBy(
        F.shiftrightunsigned("hash", shift).cast("long").alias("id")
    ).count()
    dense_counts = (
        lines.sparkSession.range(counters).join(counts, "id", "left").fillna(0)
    )
    frequency_window = Window.orderBy("count", "id")
    total = F.sum("count").over(
        frequency_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    ranked = dense_counts.select(
        (F.col("id") * counters + F.row_number().over(frequency_window) - 1).alias(
            "id_and_rank"
        ),
        (F.col("count") <= F.least(total * COMMON_SHARE, F.lit(MAX_LIST_LENGTH))).alias(
            "rare"
        ),
    )

    def build_mask(id_and_rank: Column, counter: Column) -> Column:
        signed_rank = (id_and_rank % counters - counters // 2).cast("int")
        return F.shiftleft(signed_rank.bitwiseXOR(counter), shift)

    masks = F.transform(F.sort_array(F.collect_list("id_and_rank")), build_mask)
    return ranked.agg(F.concat(masks, F.array(F.count_if("rare").cast("int")))).scalar()


def _parity_bitmap(hashes: Column, bit_fn: Callable[[Column], Column]) -> Column:
    """Toggle one of 64 bits per token where `bit_fn` is 1. Hamming distance is a lower bound on differing tokens."""
    empty_bitmap = F.lit(0).cast("long")
    return F.aggregate(
        hashes,
        empty_bitmap,
        lambda acc, one: acc.bitwiseXOR(F.call_function("shiftleft", bit_fn(one), one)),
    )


def _compute_signatures(
    lines: DataFrame, shift: int, min_similarity: Fraction
) -> DataFrame:
    """Return each line's ID (`line`), location, size, bitmaps and prefix, plus the `common` token cutoff key.

    Token counts come from a subquery over the same lines, which reuses the shuffle and avoids tokenizing twice.
    """
    counters = 1 << (32 - shift)
    order = _rarity_order(lines, shift)
    hashes = F.col("hashes")
    size = F.size("hashes")

    def to_sort_key(one: Column) -> Column:
        # Non-nullable keys are sorted as primitives, which is several times faster.
        return F.coalesce(
            one.bitwiseXOR(F.col("masks")[F.shiftrightunsigned(one, shift)]), F.lit(0)
        )

    prefix_length = (
        size
        - F.ceil(
            size.cast("long") * min_similarity.numerator / min_similarity.denominator
        )
        + 1
    ).cast("int")
    half_bits = _parity_bitmap(
        hashes, lambda one: F.shiftrightunsigned(one, 31).cast("long")
    )
    signatures = lines.withColumn("masks", order).select(
        "place",
        size.alias("size"),
        _parity_bitmap(hashes, lambda one: F.lit(1).cast("long")).alias("bits"),
        F.when(size > LONG_LINE_THRESHOLD, half_bits).alias("half_bits"),
        F.slice(F.sort_array(F.transform(hashes, to_sort_key)), 1, prefix_length).alias(
            "prefix"
        ),
        F.shiftleft(order[counters].cast("long") - counters // 2, shift).alias(
            "common"
        ),
    )
    return signatures.withColumn("line", F.monotonically_increasing_id())


def _may_match(min_similarity: Fraction) -> Column:
    """Build the bitmap, length and positional filters for prefix entries `a` and `b` that share a token."""
    num = f"{min_similarity.numerator}L"
    denom = f"{min_similarity.denominator}L"
    half_xor = "coalesce(a.half_bits ^ b.half_bits, 0L)"
    return F.expr(f"""{num} * bit_count(a.bits ^ b.bits) <= ({denom} - {num}) * a.size
        AND {denom} * least(a.size, b.size) >= {num} * greatest(a.size, b.size)
        AND ({denom} + {num}) * least(a.size - a.position, b.size - b.position) >= {num} * (a.size + b.size)
        AND ({denom} + {num}) * (bit_count({half_xor}) + bit_count({half_xor} ^ a.bits ^ b.bits))
            <= ({denom} - {num}) * (a.size + b.size)""")


def _explode_prefixes(signatures: DataFrame) -> DataFrame:
    return signatures.select(
        *SIGNATURE_COLUMNS, "common", F.posexplode("prefix").alias("position", "token")
    )


def _filter_prefix_entries(
    entries: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Keep entries that pass the filters against another line, using semi joins to avoid generating pairs.

    In a passing pair, the shorter line's entry is in roughly the first half of its prefix. Only those entries
    are indexed, and their tokens are the rarest, so the posting lists are several times shorter. A second
    join finds indexed entries that match a non-indexed entry, which can produce harmless duplicates.
    """
    num = min_similarity.numerator
    denom = min_similarity.denominator
    in_index_prefix = F.expr(f"{denom + num}L * (size - position) >= {2 * num}L * size")
    join_condition = (
        F.expr("a.token = b.token")
        & _may_match(min_similarity)
        & F.expr("a.line != b.line")
    )
    index = entries.filter(in_index_prefix).alias("b")
    probe_matches = scratch.keep(
        entries.alias("a").join(index, join_condition, "left_semi")
    )
    index_matches = index.join(
        broadcast_if_small(probe_matches.filter(~in_index_prefix)).alias("a"),
        join_condition,
        "left_semi",
    )
    return probe_matches.union(index_matches).select("line", "position", "token")


def _find_candidate_entries(
    signatures: DataFrame, min_similarity: Fraction, scratch: Scratch
) -> DataFrame:
    """Return `line`, `position` and `token` for the prefix entries that may produce a match.

    Entries for common tokens would skew the self-join, so they are passed through unfiltered.
    """
    entries = _explode_prefixes(signatures)
    rare_candidates = _filter_prefix_entries(
        entries.filter("token < common").drop("common"), min_similarity, scratch
    )
    return rare_candidates.union(
        entries.filter("token >= common").select(rare_candidates.columns)
    )


def _enrich_candidates(
    candidates: DataFrame, signatures: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate lines, and their entries salted by token and joined to each line's signature and location."""
    lines = signatures.select(*SIGNATURE_COLUMNS, "place")
    lines = scratch.keep(
        lines.join(
            broadcast_if_small(candidates.select("line"), 16), "line", "left_semi"
        )
    )
    return lines, scratch.keep(
        salt_hot_keys(candidates, ["token"], ["line"]).join(lines, "line")
    )


def _group_by_document(lines: DataFrame, value: Column, name: str) -> DataFrame:
    """Collect each line's `value` into one list per `doc`.

    A document's lines are already spread across partitions, so map-side aggregation would not help. The
    aggregation is sort-based, which is much faster when the first grouping key is numeric.
    """
    partitioned = lines.select("line", "place.*", "place.doc.hash").repartition(
        "hash", "doc"
    )
    return (
        partitioned.groupBy("hash", "doc")
        .agg(F.collect_list(value).alias(name))
        .drop("hash")
    )


def _token_sets(texts: DataFrame, candidates: DataFrame, scratch: Scratch) -> DataFrame:
    """Re-read each candidate `line` from its document and return its `tokens` as 64-bit hashes."""
    candidates_by_doc = scratch.keep(
        _group_by_document(candidates, F.struct("line", "line_no"), "wanted")
    )
    candidate_docs = texts.join(
        broadcast_if_small(candidates_by_doc, 80 + 32 * F.size("wanted")), "doc"
    )
    candidate_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda one: one.withField("content", lines[one.line_no])
        ),
    )
    lines = drop_copies(
        candidate_docs.select(F.inline(candidate_lines)).select("line", "content"),
        ["line"],
    )
    return lines.select(
        "line",
        F.transform(
            _distinct_words(lines.content), lambda word: F.xxhash64(word)
        ).alias("tokens"),
    )


def _is_similar(one: str, other: str, min_similarity: Fraction) -> Column:
    overlap = F.size(F.array_intersect(one, other))
    total_size = F.size(one) + F.size(other)
    return (
        overlap.cast("long") * (min_similarity.numerator + min_similarity.denominator)
        >= total_size.cast("long") * min_similarity.numerator
    )


def _match_earliest_lines(
    entries: DataFrame,
    token_sets: DataFrame,
    min_similarity: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return each `line` similar to the earliest line for one of its prefix tokens. This finds most near-duplicates."""
    entry = F.struct("place", *SIGNATURE_COLUMNS, "position")
    earliest_entries = replicate_across_salts(
        entries.groupBy("token", "_salts").agg(F.min(entry).alias("b"))
    )
    pairs = scratch.keep(
        entries.select("token", "_salt", entry.alias("a"))
        .join(earliest_entries, ["token", "_salt"])
        .filter(F.expr("a.line != b.line") & _may_match(min_similarity))
        .selectExpr("a.line", "b.line AS leader")
        .distinct()
    )
    earliest_tokens = token_sets.selectExpr("line AS leader", "tokens AS other")
    pairs_with_tokens = salted_join(pairs, earliest_tokens, ["leader"], ["line"]).join(
        token_sets, "line"
    )
    return (
        pairs_with_tokens.filter(_is_similar("tokens", "other", min_similarity))
        .select("line")
        .distinct()
    )


def _match_any_earlier_line(
    probes: DataFrame,
    entries: DataFrame,
    token_sets: DataFrame,
    min_similarity: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return each `line` in `probes` that is similar to any earlier line.

    One match is enough, so semi joins stop at the first instead of enumerating all pairs in a duplicate cluster.
    On both sides, token sets are joined only to entries that pass the filters against at least one other entry.
    """
    join_condition = (
        F.expr("a.token = b.token AND a._salt = b._salt")
        & _may_match(min_similarity)
        & F.expr("b.place < a.place")
    )
    replicated_probes = replicate_across_salts(scratch.keep(probes)).alias("a")
    index_candidates = scratch.keep(
        entries.alias("b").join(replicated_probes, join_condition, "left_semi")
    )
    probe_candidates = replicated_probes.join(
        index_candidates.alias("b"), join_condition, "left_semi"
    ).join(token_sets, "line")
    is_match = join_condition & _is_similar("a.tokens", "b.tokens", min_similarity)
    return (
        probe_candidates.alias("a")
        .join(
            index_candidates.join(token_sets, "line").alias("b"), is_match, "left_semi"
        )
        .select("line")
    )


def remove_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = NUM_COUNTERS,
    use_arrow: bool = False,
) -> DataFrame:
    """Add `clean_text`, the text with duplicates and near-duplicates of earlier lines in the corpus removed.

    Lines are split on `\\n` and tokenized into distinct lowercased words. A line is removed if its Jaccard
    similarity to any earlier line, retained or not, is at least `threshold`. Lines are ordered by document
    ID, then line number. `removed_lines` lists the zero-based numbers of removed lines, and `n_kept_lines`
    counts the retained non-blank lines. `counters` is the frequency table size and must be a power of two.
    `counters` and `use_arrow` only affect performance.

    All input rows are returned. Blank lines and null texts are preserved, and there is no limit on line or
    text length. Null IDs sort last, and different texts with the same ID are ordered by text hash. Rows with
    the same ID and text are treated as one document and get the same result. Empty input produces empty
    output. Existing output columns are replaced.
    """
    cleaned = _clean_documents(docs, threshold, id_col, text_col, counters, use_arrow)
    return unpack_row(cleaned, "clean_text", "removed_lines", "n_kept_lines")


def dedupe_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int = NUM_COUNTERS,
    use_arrow: bool = False,
) -> DataFrame:
    """Replace `text_col` with the cleaned text from `remove_similar_lines`, dropping rows that lose all their words."""
    cleaned = _clean_documents(docs, threshold, id_col, text_col, counters, use_arrow)
    retained_docs = cleaned.filter("n_kept_lines > 0 OR size(removed_lines) = 0")
    return retained_docs.select(
        F.col("row").withField(text_col, F.col("clean_text")).alias("row")
    ).select("row.*")


def _clean_documents(
    docs: DataFrame,
    threshold: float,
    id_col: str,
    text_col: str,
    counters: int,
    use_arrow: bool,
) -> DataFrame:
    min_similarity = threshold_to_fraction(threshold)
    shift = _counter_shift(counters)
    doc_key = F.struct(
        F.isnull(id_col).alias("unnamed"),
        F.col(id_col).alias("id"),
        F.xxhash64(text_col).alias("hash"),
    )
    texts = docs.select(doc_key.alias("doc"), clean_text_column(text_col).alias("text"))
    with WorkTables(docs.sparkSession) as scratch:
        if use_arrow:
            frequencies = scratch.keep(
                line_filters.frequency_levels(texts, counters, COMMON_SHARE)
            )
            signatures = scratch.keep(
                line_filters.first_occurrences(texts, frequencies, min_similarity)
            )
            candidates = line_filters.find_candidate_entries(signatures, min_similarity)
        else:
            signatures = scratch.keep(
                _compute_signatures(_distinct_lines(texts), shift, min_similarity)
            )
            candidates = _find_candidate_entries(signatures, min_similarity, scratch)
        candidate_lines, entries = _enrich_candidates(
            scratch.keep(candidates), signatures, scratch
        )
        token_sets = scratch.keep(_token_sets(texts, candidate_lines, scratch))
        first_pass_duplicates = scratch.keep(
            _match_earliest_lines(entries, token_sets, min_similarity, scratch)
        )
        unmatched_entries = entries.join(
            broadcast_if_small(first_pass_duplicates, 32), "line", "left_anti"
        )
        second_pass_duplicates = _match_any_earlier_line(
            unmatched_entries, entries, token_sets, min_similarity, scratch
        )
        retained_lines = signatures.join(
            broadcast_if_small(
                first_pass_duplicates.union(scratch.keep(second_pass_duplicates)), 32
            ),
            "line",
            "left_anti",
        )
        retained_by_doc = materialize(
            _group_by_document(retained_lines, F.col("line_no"), "kept")
        )

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.sequence(F.lit(0), F.size(lines) - 1)
        duplicate_line_numbers = F.filter(
            F.array_except(line_numbers, "kept"), lambda n: lines[n].rlike(WORD)
        )
        return let(
            duplicate_line_numbers,
            lambda removed: F.struct(
                F.array_join(
                    F.transform(
                        F.array_except(line_numbers, removed), lambda n: lines[n]
                    ),
                    "\n",
                ).alias("clean_text"),
                F.coalesce(removed, F.array()).alias("removed_lines"),
                F.size("kept").alias("n_kept_lines"),
            ),
        )

    return (
        docs.select(pack_row(), doc_key.alias("doc"))
        .join(
            broadcast_if_small(retained_by_doc, 80 + 4 * F.size("kept")), "doc", "left"
        )
        .withColumn("kept", F.coalesce("kept", F.array()))
        .select(
            "row",
            F.inline(F.array(let(F.split(F.col("row")[text_col], "\n"), rebuild_text))),
        )
    )
