"""Cluster near-duplicates using Order MinHash (Marçais et al., 2019) and banded alignment."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.llm.alignment import has_min_matches
from cabshare.llm.components import component_roots
from cabshare.llm.rows import get_keyed_texts, row_key
from cabshare.llm.set_join import (
    ROUNDING_TOLERANCE,
    SKETCH_COLUMNS,
    Overlap,
    candidate_pairs,
    explode_prefixes,
    sketch_sets,
    broadcast_token_frequencies,
)
from cabshare.llm.words import (
    Ragged,
    label_occurrences,
    mix64,
    split_words,
    rebatch_by_text_size,
    hash_word_ngrams,
)
from cabshare.operators.skew import lookup
from cabshare.sources.storage import materialize, releases_intermediates

_SIGNATURE_BITS = 1024
_MATRIX_CELLS = 1 << 18


@dataclass(frozen=True)
class OrderMinHash:
    """Locality-sensitive hashing under which texts collide if they share shingles in the same order.

    Each of the ``tables`` hash functions selects the ``picks`` shingles with the smallest hashes;
    repeated shingles are distinguished by occurrence number. The selected shingles, in text order,
    form the bucket key. With the defaults, two texts that are only 80% aligned are expected to
    share 28 buckets.
    """

    shingle_words: int = 5
    picks: int = 2
    tables: int = 64

    def shingles(self, texts: pa.Array) -> Ragged:
        return hash_word_ngrams(split_words(texts), self.shingle_words)

    def buckets(self, words: Ragged) -> Ragged:
        """Return one bucket key per table for each text, or none if it is shorter than a shingle."""
        seeds = mix64(np.arange(1, self.tables + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32)[:, None] | 1
        shingles = hash_word_ngrams(words, self.shingle_words)
        selected = [
            self._pick(label_occurrences(row), multipliers)
            for row in shingles
            if len(row)
        ]
        selected = np.array(selected, np.uint64).reshape(-1, self.picks, self.tables)
        keys = seeds
        for position in range(self.picks):
            keys = mix64(keys + selected[:, position])
        return Ragged.of_sizes(keys.ravel(), (shingles.sizes() > 0) * self.tables)

    def _pick(self, shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        base_hashes = mix64(shingles).astype(np.uint32)
        positions = np.empty((self.picks, self.tables), np.int64)
        chunk_size = max(_MATRIX_CELLS // len(shingles), 1)
        for start in range(0, self.tables, chunk_size):
            hashes = multipliers[start : start + chunk_size] * base_hashes
            for min_positions in positions[:, start : start + chunk_size]:
                min_positions[:] = hashes.argmin(axis=1)
                hashes[np.arange(len(hashes)), min_positions] = 0xFFFFFFFF
        return shingles[np.sort(positions, axis=0)]


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by ``near_duplicate_classes``."""
    representatives = near_duplicate_classes(docs, threshold).where("kept")
    keyed_docs = docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
    return (
        keyed_docs.dropDuplicates(["row_key"])
        .join(representatives, "row_key", "left_semi")
        .select("row.*")
    )


@releases_intermediates
def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, sketch: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign every document to a near-duplicate cluster.

    Returns ``row_key``, ``doc_id``, ``class_id``, ``class_size`` and ``kept``.

    Two texts match if they have the same words (see ``words``), or if they share a bucket and their
    edit similarity is at least ``threshold``. Edit similarity is the fraction of the longer text's
    shingles that align, in order, with the other text, so reordered passages are not duplicates.
    Each cluster is a connected component of the match graph; its lowest ``doc_id`` is ``kept``.

    Long texts are never truncated. Texts with no words match only identical texts, with null treated
    as empty. Rows with the same id and text are deduplicated. Other rows with a duplicate or null id
    are treated as separate documents; a checksum of the text breaks ties, and null ids sort last.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = get_keyed_texts(docs)
    schema = "row_key binary, doc_id bigint, fingerprint binary, buckets array<bigint>"
    sketches = materialize(
        texts.mapInArrow(partial(_sketch_texts, sketch), schema), "sketches"
    )
    distinct_sketches = sketches.groupBy("fingerprint").agg(
        F.min("row_key").alias("id"), F.first("buckets").alias("buckets")
    )
    distinct_sketches = materialize(distinct_sketches, "distinct-texts")
    roots = _cluster_similar_texts(
        distinct_sketches.select("id", "buckets"), texts, sketch, threshold
    )

    fingerprint_roots = _with_root(
        distinct_sketches.select("fingerprint", "id"), roots
    ).drop("id")
    doc_rows = sketches.drop("buckets").distinct()
    doc_rows = materialize(
        lookup(doc_rows, fingerprint_roots, ["fingerprint"]).drop("fingerprint"),
        "classes",
    )
    clusters = doc_rows.groupBy("root").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("class_size")
    )
    return lookup(doc_rows, clusters, ["root"]).selectExpr(
        "row_key", "doc_id", "class_id", "class_size", "row_key = root AS kept"
    )


def _cluster_similar_texts(
    distinct_sketches: DataFrame,
    texts: DataFrame,
    sketch: OrderMinHash,
    threshold: float,
) -> DataFrame:
    """Compute the connected components of matching texts that share a bucket.

    Each text is first aligned with one of its bucket leaders, which connects a cluster of
    near-duplicates with one alignment per member. Buckets that still span several components are
    usually caused by a passage quoted in otherwise dissimilar texts. Instead of enumerating their
    pairs, candidates are generated by prefix filtering on the rarest shingles, which has no false
    negatives (see ``set_join``). That stage also tries leaders first, and compares only the texts
    that remain in different components pairwise.
    """
    bucket_entries = distinct_sketches.select("id", F.explode("buckets").alias("key"))
    leaders = bucket_entries.groupBy("key").agg(
        F.min("id").alias("leader"), F.count("*").alias("n")
    )
    members = lookup(bucket_entries, leaders.where("n > 1").drop("n"), ["key"], "inner")
    members = materialize(members, "bucket-members")
    texts = texts.selectExpr("row_key AS id", "text").dropDuplicates(["id"])
    texts = materialize(
        texts.join(members.select("id").distinct(), "id"), "colliding-texts"
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return materialize(
            _verify_by_alignment(pairs, texts, sketch, threshold), "links"
        )

    def merge_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
        return roots if edges.isEmpty() else component_roots(roots.union(edges))

    roots = component_roots(verify_pairs(_with_primary_leader(members)))
    unresolved = _get_multi_component_entries(members, roots).select("id").distinct()
    unresolved = materialize(texts.join(unresolved, "id"), "unsettled-texts")
    if unresolved.isEmpty():
        return roots

    measure = Overlap(threshold)
    sketch_fn = partial(
        _sketch_multisets,
        sketch,
        broadcast_token_frequencies(unresolved, sketch.shingles),
        threshold,
    )
    multisets = materialize(
        unresolved.mapInArrow(sketch_fn, f"id binary, {SKETCH_COLUMNS}"), "bags"
    )
    entries = _get_multi_component_entries(
        explode_prefixes(multisets.drop("signature"), measure), roots
    )
    entries = materialize(entries.drop("open"), "entries")

    # The text with the fewest unique shingles is the most likely to match the rest of its posting list.
    leader_expr = F.expr("min(struct(size / reach, id)).id AS leader")
    with_leaders = lookup(entries, entries.groupBy("key").agg(leader_expr), ["key"])
    roots = merge_components(
        roots,
        verify_pairs(
            _filter_unresolved_pairs(
                _with_primary_leader(with_leaders), distinct_sketches, roots
            )
        ),
    )

    entries = _get_multi_component_entries(entries, roots).join(
        multisets.select("id", "signature"), "id"
    )
    entries = materialize(entries, "entries")
    if entries.isEmpty():
        return roots
    return merge_components(
        roots,
        verify_pairs(
            _filter_unresolved_pairs(
                candidate_pairs(entries, measure), distinct_sketches, roots
            )
        ),
    )


def _with_primary_leader(members: DataFrame) -> DataFrame:
    """Pair each ``id`` with its most frequent leader, excluding itself."""
    return (
        members.where("id != leader")
        .groupBy("id", "leader")
        .count()
        .groupBy("id")
        .agg(F.expr("min(struct(-count, leader)).leader"))
    )


def _filter_unresolved_pairs(
    pairs: DataFrame, distinct_sketches: DataFrame, roots: DataFrame
) -> DataFrame:
    """Keep the pairs that share a bucket but are still in different components."""
    nodes = _with_root(distinct_sketches, roots)
    return (
        pairs.toDF("id", "other")
        .join(nodes, "id")
        .transform(
            lookup, nodes.toDF("other", "other_buckets", "other_root"), ["other"]
        )
        .where("root != other_root AND arrays_overlap(buckets, other_buckets)")
        .select("id", "other")
    )


def _get_multi_component_entries(entries: DataFrame, roots: DataFrame) -> DataFrame:
    """Return entries whose ``key`` spans several components, flagging all but the largest ``open``."""
    entries = _with_root(entries, roots)
    largest_components = (
        entries.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            F.expr("max(struct(count, root)).root AS largest"),
            F.count("*").alias("n_roots"),
        )
        .where("n_roots > 1")
    )
    joined = lookup(entries, largest_components, ["key"], "inner")
    return joined.withColumn("open", F.expr("root != largest")).drop(
        "root", "largest", "n_roots"
    )


def _with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("id", "root"), "id", "left")
    return joined.withColumn("root", F.coalesce("root", "id"))


def _verify_by_alignment(
    pairs: DataFrame, texts: DataFrame, sketch: OrderMinHash, threshold: float
) -> DataFrame:
    """Keep the pairs that meet the threshold. Leaders are joined last to shuffle their text only once."""
    return (
        pairs.toDF("id", "other")
        .join(texts, "id")
        .join(texts.toDF("other", "other_text"), "other")
        .mapInArrow(
            partial(_filter_similar_pairs, sketch, threshold), "id binary, other binary"
        )
    )


def _filter_similar_pairs(
    sketch: OrderMinHash, threshold: float, batches: Iterator[pa.RecordBatch]
):
    def is_similar(a: np.ndarray, b: np.ndarray) -> bool:
        return has_min_matches(
            a.tolist(),
            b.tolist(),
            math.ceil(threshold * max(len(a), len(b)) - ROUNDING_TOLERANCE),
        )

    for pairs in rebatch_by_text_size(batches):
        shingles = sketch.shingles(pairs["text"])
        other_shingles = sketch.shingles(pairs["other_text"])
        yield pairs.select(["id", "other"]).filter(
            pa.array(map(is_similar, shingles, other_shingles), pa.bool_())
        )


def _sketch_texts(sketch: OrderMinHash, batches: Iterator[pa.RecordBatch]):
    for batch in rebatch_by_text_size(batches):
        words = split_words(batch["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(
                text_words if len(text_words) else (text.as_py() or "").encode()
            )
            for text_words, text in zip(words, batch["text"], strict=True)
        ]
        yield (
            batch.drop_columns(["text"])
            .append_column("fingerprint", pa.array(fingerprints, pa.binary()))
            .append_column("buckets", sketch.buckets(words).to_arrow())
        )


def _sketch_multisets(
    sketch: OrderMinHash,
    frequencies: Broadcast,
    threshold: float,
    batches: Iterator[pa.RecordBatch],
):
    for batch in rebatch_by_text_size(batches):
        shingles = sketch.shingles(batch["text"])
        multisets = Ragged(
            np.concatenate(list(map(label_occurrences, shingles))), shingles.bounds
        )
        sketches = sketch_sets(multisets, frequencies.value, threshold, _SIGNATURE_BITS)
        yield pa.record_batch({"id": batch["id"], **sketches})
