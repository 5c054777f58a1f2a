"""Detect benchmark contamination using rare n-gram seeds and Smith-Waterman alignment."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabshare.llm.alignment import MATCH, smith_waterman
from cabshare.llm.rows import get_keyed_texts, row_key
from cabshare.llm.words import (
    Ragged,
    mix64,
    split_words,
    rebatch_by_text_size,
    hash_word_ngrams,
)
from cabshare.operators.skew import materialize_lookup, lookup
from cabshare.sources.storage import materialize, releases_intermediates

# The Bloom filter of benchmark n-grams uses one 64-bit cell per n-gram, capped at 32 MiB.
_MAX_FILTER_CELLS = 1 << 22

# Relative error of the HyperLogLog estimate of n-gram frequency.
_COUNT_ERROR = 0.1

# A document's candidate passages are grouped into one row per this many words.
_MAX_PASSAGE_WORDS = 50_000

_MATCH_SCHEMA = pa.schema(
    {
        "row_key": pa.binary(),
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for selecting seed n-grams and accepting an alignment as contamination.

    An item's n-gram of ``seed_words`` words is rare if it occurs at most ``rare_share`` times per
    document. Occurrences with the same context count once, so duplicating a passage does not
    inflate its n-gram frequencies. The rarer half of an item's n-grams are always seeds, as is the
    rarest in each window of ``least_words`` words, unless many items share it. A quoted item is
    therefore detected no matter how often it is duplicated.

    A matching word scores 2; a substitution, insertion or deletion scores -1. An alignment must
    reach ``min_similarity`` times the score of an exact match. Regardless of item length, this
    threshold is capped at the score of ``enough_words`` matches and floored at the score of
    ``least_words`` matches, unless the whole item is shorter.
    """

    seed_words: int = 3
    rare_share: float = 1e-4
    min_similarity: float = 0.5
    least_words: int = 8
    enough_words: int = 13

    def needed_score(self, item_length: int) -> float:
        required_words = max(self.min_similarity * item_length, self.least_words)
        return MATCH * min(required_words, self.enough_words, item_length)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that match a benchmark item, preserving all columns."""
    leaked_keys = materialize_lookup(
        benchmark_matches(docs, benchmark, rule).select("row_key").distinct()
    )
    return docs.join(leaked_keys, row_key() == leaked_keys["row_key"], "left_anti")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the best match, if any, for each row.

    The best match has the highest ``similarity``, with ties broken by the lowest ``item_id``.
    """
    match_cols = ["item_id", "score", "similarity", "start_word", "end_word"]
    best_matches = (
        benchmark_matches(docs, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.count("*").alias("n"),
            F.min(F.struct(-F.col("similarity"), *match_cols)).alias("best"),
        )
    )
    return (
        get_keyed_texts(docs)
        .join(best_matches, "row_key", "left")
        .selectExpr(
            "doc_id",
            "n IS NOT NULL AS contaminated",
            "nvl(n, 0) AS n_items",
            *(f"best.{name}" for name in match_cols),
        )
    )


@releases_intermediates
def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find the best match for each ``benchmark`` item (``item_id``, ``text``) in each document.

    Returns ``row_key``, ``doc_id``, ``item_id``, the alignment ``score``, its ``similarity``
    (1 for an exact match), and the document span ``start_word`` to ``end_word`` (exclusive).
    Matching ignores case and punctuation (see ``words``).

    Texts are never truncated. Documents and items that are null or shorter than a seed never
    match. Each row is evaluated on its own text, even if its ID is null or duplicated; duplicate
    rows and items produce a single match.
    """
    texts = get_keyed_texts(docs)
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").distinct()
    items = items.withColumn("item", F.xxhash64("item_id", "text")).mapInArrow(
        partial(_tokenize_items, rule.seed_words),
        "item_id bigint, item bigint, words array<bigint>, grams array<bigint>",
    )
    items = materialize(items, "items")
    ngrams = items.selectExpr(
        "item", "size(words) AS length", "posexplode(grams) AS (offset, gram)"
    )

    # The first scan only counts, so positions of frequent n-grams are never stored or shuffled.
    find_occurrences = partial(
        _find_ngram_occurrences, _build_bloom_filter(ngrams), rule.seed_words
    )
    occurrences = texts.select("text").mapInArrow(
        find_occurrences, "gram bigint, context bigint"
    )
    seeds = materialize(_select_seeds(ngrams, occurrences, rule, docs.count()), "seeds")
    find_hits = partial(_find_hits, _build_bloom_filter(seeds), rule.seed_words)
    hits = texts.mapInArrow(find_hits, "row_key binary, position bigint, gram bigint")

    # Each seed hit implies a start position for the item. Merge nearby starts into one passage.
    passages = (
        hits.join(materialize_lookup(seeds), "gram")
        .withColumn("begin", F.col("position") - F.col("offset"))
        .groupBy("row_key", "item", "length", F.expr("floor(begin / length) AS band"))
        .agg(
            F.expr("greatest(min(begin) - length, 0) AS start"),
            F.expr("max(begin) + 2 * length AS end"),
        )
        .join(items.drop("grams"), "item")
        .groupBy("row_key", F.expr(f"start DIV {_MAX_PASSAGE_WORDS} AS stretch"))
        .agg(
            F.collect_list(F.struct("item_id", "start", "end", "words")).alias(
                "passages"
            )
        )
    )
    matches = texts.join(materialize_lookup(passages), "row_key").mapInArrow(
        partial(_align_passages, rule), from_arrow_schema(_MATCH_SCHEMA)
    )
    best_match = F.expr(
        "min(struct(-score, start_word, end_word, score, similarity)) AS best"
    )
    matches = (
        matches.groupBy("row_key", "doc_id", "item_id")
        .agg(best_match)
        .select("*", "best.*")
    )
    return materialize(matches.select(_MATCH_SCHEMA.names), "benchmark-matches")


def _select_seeds(
    ngrams: DataFrame, occurrences: DataFrame, rule: ContaminationRule, n_docs: int
) -> DataFrame:
    """Return the rows of ``ngrams`` that qualify as seeds under ``rule``."""
    corpus_counts = occurrences.groupBy("gram").agg(
        F.approx_count_distinct("context", _COUNT_ERROR).alias("n")
    )
    counts = (
        ngrams.groupBy("gram")
        .agg(F.count_distinct("item").alias("n_items"))
        .join(corpus_counts, "gram", "left")
        .selectExpr("gram", "n_items", "n_items + nvl(n, 0) AS n_uses")
    )
    ngrams_with_counts = materialize(lookup(ngrams, counts, ["gram"]), "gram-counts")

    item_window = Window.partitionBy("item")
    max_offset = max(rule.least_words - rule.seed_words, 0)
    forward_window = item_window.orderBy("offset").rowsBetween(0, max_offset)
    backward_window = item_window.orderBy("offset").rowsBetween(-max_offset, 0)
    has_full_window = F.col("offset") + rule.least_words <= F.col("length")
    max_frequency = F.greatest(
        2 * F.median("n_uses").over(item_window), F.lit(rule.rare_share * n_docs)
    )
    return (
        ngrams_with_counts.withColumn("most", max_frequency)
        .withColumn(
            "rarest_ahead",
            F.when(has_full_window, F.min("n_uses").over(forward_window)),
        )
        .withColumn(
            "rarest_of_a_run",
            F.col("n_uses") == F.max("rarest_ahead").over(backward_window),
        )
        .where("n_uses <= most OR rarest_of_a_run AND n_items <= most")
        .select(ngrams.columns)
    )


def _build_bloom_filter(ngrams: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter used to drop most corpus n-grams before the shuffle."""
    n_cells = min(1 << ngrams.count().bit_length(), _MAX_FILTER_CELLS)
    bitmask_sql = (
        "shiftleft(1L, int(gram >>> 58)) | shiftleft(1L, int((gram >>> 52) & 63))"
    )
    nonzero_cells = (
        ngrams.groupBy(F.expr(f"gram & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
        .toArrow()
    )
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return ngrams.sparkSession.sparkContext.broadcast(cells.view(np.uint64))


def _passing(bloom: Broadcast, ngrams: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices in ``ngrams.values`` that pass the Bloom filter and their row indices."""
    hashes = ngrams.values
    cells = bloom.value[(hashes & (len(bloom.value) - 1)).view(np.int64)]
    hit_indices = np.flatnonzero(
        (cells >> (hashes >> 58)) & (cells >> ((hashes >> 52) & 63)) & 1
    )
    return hit_indices, np.searchsorted(ngrams.bounds, hit_indices, "right") - 1


def _find_ngram_occurrences(
    bloom: Broadcast, n: int, batches: Iterator[pa.RecordBatch]
):
    """Yield n-grams that pass the Bloom filter, each with a hash of its surrounding n-grams."""
    for batch in rebatch_by_text_size(batches):
        ngrams = hash_word_ngrams(split_words(batch["text"]), n)
        hit_indices, row_indices = _passing(bloom, ngrams)
        left_context = ngrams.values[
            np.maximum(hit_indices - n, ngrams.bounds[row_indices])
        ]
        right_context = ngrams.values[
            np.minimum(hit_indices + n, ngrams.bounds[row_indices + 1] - 1)
        ]
        yield pa.record_batch(
            {
                "gram": ngrams.values[hit_indices].view(np.int64),
                "context": (mix64(left_context) + right_context).view(np.int64),
            }
        )


def _find_hits(bloom: Broadcast, n: int, batches: Iterator[pa.RecordBatch]):
    for batch in rebatch_by_text_size(batches):
        ngrams = hash_word_ngrams(split_words(batch["text"]), n)
        hit_indices, row_indices = _passing(bloom, ngrams)
        yield pa.record_batch(
            {
                "row_key": batch["row_key"].take(row_indices),
                "position": hit_indices - ngrams.bounds[row_indices],
                "gram": ngrams.values[hit_indices].view(np.int64),
            }
        )


def _tokenize_items(n: int, batches: Iterator[pa.RecordBatch]):
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        yield (
            batch.drop_columns(["text"])
            .append_column("words", words.to_arrow())
            .append_column("grams", hash_word_ngrams(words, n).to_arrow())
        )


def _align_passages(rule: ContaminationRule, batches: Iterator[pa.RecordBatch]):
    for batch in rebatch_by_text_size(batches):
        doc_keys = batch.select(["row_key", "doc_id"]).to_pylist()
        candidates = zip(
            doc_keys, split_words(batch["text"]), batch["passages"], strict=True
        )
        matches = [
            doc_key | match
            for doc_key, words, passages in candidates
            for passage in passages
            if (match := _align_passage(words.view(np.int64), passage, rule))
        ]
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)


def _align_passage(
    words: np.ndarray, passage: pa.StructScalar, rule: ContaminationRule
) -> dict | None:
    item_words = passage["words"].values.to_numpy()
    start = passage["start"].as_py()
    words = words[start : passage["end"].as_py()]
    min_score = rule.needed_score(len(item_words))
    passage_vocab = set(words.tolist())
    if MATCH * sum(word in passage_vocab for word in item_words.tolist()) < min_score:
        return None
    alignment = smith_waterman(item_words, words)
    if alignment.score < min_score:
        return None
    return {
        "item_id": passage["item_id"].as_py(),
        "score": alignment.score,
        "similarity": alignment.score / (MATCH * len(item_words)),
        "start_word": start + alignment.start,
        "end_word": start + alignment.end,
    }
