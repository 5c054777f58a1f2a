"""Deduplicate lines across the corpus using an exact set-similarity join."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.llm.rows import get_keyed_texts, row_key
from cabshare.llm.set_join import (
    ROUNDING_TOLERANCE,
    SKETCH_COLUMNS,
    Jaccard,
    candidate_pairs,
    find_candidates_in_passes,
    explode_prefixes,
    sketch_sets,
    broadcast_token_frequencies,
)
from cabshare.llm.words import (
    Ragged,
    matrix_to_binary,
    index_ranges,
    mix64,
    split_words,
    rebatch_by_text_size,
)
from cabshare.operators.skew import (
    materialize_lookup_or_none,
    materialize_lookup,
    lookup,
    sampling_stride,
)
from cabshare.settings import TILE_ROWS
from cabshare.sources.storage import materialize, releases_intermediates

_SIGNATURE_BITS = 128

# The prefix index is twice the size of the compressed corpus. Shuffle it in this many sequential
# passes so that executors hold only one pass's shuffle data on disk at a time.
_NUM_PASSES = 2

# If a line's best candidate fails verification, try this many candidates per posting list before
# falling back to all of them.
_FALLBACK_CANDIDATES = 3

# A line id is the row key followed by a four-byte line number, so ids sort in corpus order.
_LINE_ID_EXPR = "concat(row_key, unhex(lpad(hex(line_no), 8, '0'))) AS id"
_ROW_KEY_EXPR = "substring(id, 1, length(id) - 4) AS row_key"
_LINE_NO_EXPR = "int(conv(hex(substring(id, -4)), 16, 10)) AS line_no"


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove every line that matches an earlier line anywhere in the corpus.

    Lines are split on ``\\n`` and ordered by ``doc_id``, then by position. Two lines match if their
    word sets (see ``words``) have a Jaccard similarity of at least ``threshold``. A line is removed
    if any earlier line matches it, even one that is itself removed. Lines with no words are kept.

    Returns ``doc_id``, the deduplicated ``text``, ``n_lines`` before removal, ``removed_lines``
    (zero-based line numbers) and ``others``, a struct of all input columns except the text.

    Null and empty texts are unchanged, and long texts are never truncated. Rows with the same id
    and text are deduplicated. Other rows that share an id are ordered by a checksum of their text,
    and null ids sort last.
    """
    removed_lines = _group_lines_by_row(repeated_lines(docs, threshold))
    other_columns = F.struct(*(docs[f"`{name}`"] for name in docs.drop("text").columns))
    keyed_docs = docs.select(
        row_key().alias("row_key"), "text", other_columns.alias("others")
    )
    lines = F.split("text", "\n")
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "line_nos"
    )
    deduped_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.col("lines")[line_no]), "\n"
    )
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(removed_lines, "row_key", "left")
        .withColumn("lines", lines)
        .select(
            "others.doc_id",
            F.when(F.isnull("line_nos"), F.col("text"))
            .otherwise(deduped_text)
            .alias("text"),
            F.expr("bigint(nvl(array_size(lines), 0)) AS n_lines"),
            F.expr("nvl(line_nos, array()) AS removed_lines"),
            "others",
        )
    )


@releases_intermediates
def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the ``id`` of every line that matches an earlier line.

    Lines with identical words are found by grouping on a fingerprint. Any other line needs only one
    match, so it is verified against its best candidate first, then against a few more. The full
    candidate set is generated only for lines that are still unresolved, which avoids a quadratic
    number of pairs within a cluster of near-duplicates.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = get_keyed_texts(docs).drop("doc_id")
    sketch_fn = partial(
        _sketch_lines, broadcast_token_frequencies(texts, split_words), threshold
    )
    schema = f"row_key binary, line_no int, fingerprint binary, {SKETCH_COLUMNS}"
    lines = (
        texts.mapInArrow(sketch_fn, schema)
        .selectExpr(_LINE_ID_EXPR, "*")
        .drop("row_key", "line_no")
    )
    lines = materialize(lines, "lines")

    first_occurrences = (
        lines.groupBy("fingerprint")
        .agg(F.min("id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
    )
    exact_duplicates = lookup(
        lines.select("fingerprint", "id"), first_occurrences, ["fingerprint"], "inner"
    )
    exact_duplicates = materialize(
        exact_duplicates.where("id != first").select("id"), "line-copies"
    )
    sketches = materialize(
        lines.drop("fingerprint").join(exact_duplicates, "id", "left_anti"), "line-sets"
    )

    measure = Jaccard(threshold)
    skewed_keys = _find_skewed_keys(sketches, measure)
    initial_results = materialize(
        _verify_candidates(
            _find_best_candidates(sketches, skewed_keys, measure), texts, threshold
        ),
        "guesses",
    )
    matched_ids = initial_results.where("matched").select("id")
    entries = _get_unresolved_entries(sketches, initial_results, skewed_keys, measure)
    if entries is not None:
        fallback_matches = _matches(entries, texts, measure, _FALLBACK_CANDIDATES)
        fallback_matches = materialize(
            fallback_matches.withColumn("settled", F.lit(True)), "second-guesses"
        )
        remaining = entries.join(fallback_matches, "id", "left")
        remaining = remaining.withColumn("open", F.expr("open AND settled IS NULL"))
        matched_ids = matched_ids.union(fallback_matches.select("id")).union(
            _matches(remaining, texts, measure)
        )
    return exact_duplicates.union(materialize(matched_ids, "line-matches"))


def _find_skewed_keys(sketches: DataFrame, measure: Jaccard) -> DataFrame:
    """Return each skewed ``key`` and the number of sub-partitions (``lanes``) to split it into.

    Counts are estimated from a sample. The estimate affects performance only, not results.
    """
    max_rows = TILE_ROWS.of(sketches)
    stride = sampling_stride(max_rows)
    sampled_prefixes = explode_prefixes(
        sketches.where(f"pmod(hash(id), {stride}) = 0"), measure
    )
    split_counts = sampled_prefixes.groupBy("key").agg(
        F.expr(f"ceil(count(*) * {stride} / {max_rows}) AS lanes")
    )
    return materialize_lookup(split_counts.where("lanes > 1"))


def _find_best_candidates(
    sketches: DataFrame, skewed_keys: DataFrame, measure: Jaccard
) -> DataFrame:
    candidates_by_pass = find_candidates_in_passes(
        sketches, skewed_keys, measure, _NUM_PASSES
    )
    pass_results = [
        materialize(candidates, "partners") for candidates in candidates_by_pass
    ]
    best_candidate = F.min(F.struct("gap", "earlier"))["earlier"].alias("earlier")
    return reduce(DataFrame.union, pass_results).groupBy("later").agg(best_candidate)


def _get_unresolved_entries(
    sketches: DataFrame,
    initial_results: DataFrame,
    skewed_keys: DataFrame,
    measure: Jaccard,
) -> DataFrame | None:
    """Return the posting list entries needed to resolve the ``open`` lines, or None if none are open.

    A line is open if its best candidate failed verification, or if it had no candidate but was
    compared with only one sub-partition of a skewed key.
    """
    entries = (
        explode_prefixes(
            sketches.join(materialize_lookup(initial_results), "id", "left"), measure
        )
        .join(skewed_keys, "key", "left")
        .withColumn("open", F.expr("nvl(NOT matched, lanes IS NOT NULL)"))
        .drop("matched", "lanes")
    )
    open_bounds = (
        entries.where("open").groupBy("key", "size").agg(F.max("reach"), F.max("id"))
    )
    open_keys = materialize_lookup_or_none(
        open_bounds.toDF("open_key", "open_size", "open_reach", "open_id")
    )
    if open_keys is None:
        return None
    candidate_filter = "reach >= open_size AND size <= open_reach AND id < open_id"
    join_condition = F.expr(f"key = open_key AND (open OR {candidate_filter})")
    return materialize(
        entries.join(open_keys, join_condition, "left_semi"), "open-lists"
    )


def _matches(
    entries: DataFrame, texts: DataFrame, measure: Jaccard, best: int | None = None
) -> DataFrame:
    """Return the ``id`` of each open line that matches a candidate (only the top ``best``, if set)."""
    pairs = candidate_pairs(entries, measure, later_open=True, best=best)
    return (
        _verify_candidates(pairs, texts, measure.threshold)
        .where("matched")
        .select("id")
        .distinct()
    )


def _verify_candidates(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Check each pair's exact Jaccard similarity; return the later line's ``id`` and ``matched``."""
    pairs = materialize(pairs, "line-pairs")
    required_lines = materialize_lookup(
        _group_lines_by_row(pairs.selectExpr("explode(array(later, earlier)) AS id"))
    )
    words = texts.join(required_lines, "row_key").mapInArrow(
        _extract_line_words, "row_key binary, line_no int, words array<bigint>"
    )
    words = materialize(
        words.selectExpr(
            _LINE_ID_EXPR, "array_distinct(words) AS words"
        ).dropDuplicates(["id"]),
        "words",
    )
    overlap = F.size(F.array_intersect("a", "b"))
    min_overlap = (F.size("a") + F.size("b")) * (
        threshold / (1 + threshold)
    ) - ROUNDING_TOLERANCE
    return (
        pairs.join(words.toDF("later", "a"), "later")
        .join(words.toDF("earlier", "b"), "earlier")
        .select(F.col("later").alias("id"), (overlap >= min_overlap).alias("matched"))
    )


def _group_lines_by_row(lines: DataFrame) -> DataFrame:
    line_positions = lines.selectExpr(_ROW_KEY_EXPR, _LINE_NO_EXPR)
    return line_positions.groupBy("row_key").agg(
        F.sort_array(F.collect_set("line_no")).alias("line_nos")
    )


def _sketch_lines(
    frequencies: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
):
    for lines in rebatch_by_text_size(
        map(_split_lines, rebatch_by_text_size(batches)), size=1 << 20
    ):
        words = split_words(lines["text"])
        hash_sums = [words.sums(), Ragged(mix64(words.values), words.bounds).sums()]
        columns = {
            "row_key": lines["row_key"],
            "line_no": lines["line_no"],
            "fingerprint": matrix_to_binary(np.column_stack(hash_sums)),
            **sketch_sets(words, frequencies.value, threshold, _SIGNATURE_BITS),
        }
        yield pa.record_batch(columns).filter(words.sizes() > 0)


def _split_lines(rows: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(rows["text"].fill_null(""), "\n")
    line_counts = lines.value_lengths().to_numpy()
    return pa.record_batch(
        {
            "row_key": rows["row_key"].take(lines.value_parent_indices()),
            "line_no": index_ranges(np.zeros_like(line_counts), line_counts).astype(
                np.int32
            ),
            "text": lines.flatten(),
        }
    )


def _extract_line_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        lines = _split_lines(batch)
        row_offsets = np.flatnonzero(lines["line_no"].to_numpy() == 0)
        line_counts = batch["line_nos"].value_lengths().to_numpy()
        lines = lines.take(
            np.repeat(row_offsets, line_counts) + batch["line_nos"].flatten().to_numpy()
        )
        words = split_words(lines["text"]).to_arrow()
        yield lines.drop_columns(["text"]).append_column("words", words)
