"""Candidate generation for exact set similarity joins.

Applies prefix, length, positional and signature filters. Tokens are sorted in one global order,
rarest first. Two sets that meet the threshold must then share a token in their short *prefixes*
(Xiao et al., 2008), so sets are only compared within the posting lists of those tokens. A frequent
token's posting list would grow with the corpus, so it is partitioned by the second shared token.
Each posting list *entry* has these columns:

- ``key``: the posting list key, used as the join key;
- ``id``: the binary set identifier, where a smaller value means an earlier set;
- ``size``: the number of tokens in the set;
- ``reach``: the maximum size of a matching set under the length and positional filters;
- ``signature``: one parity bit per token hash bucket. The Hamming distance between two signatures
  is a lower bound on the size of the sets' symmetric difference, which prunes false positives
  without fetching the sets.

The filters produce no false negatives. To handle skew, a long posting list is salted into shards
(*lanes*) of ``TILE_ROWS`` entries. The unit of comparison is a *tile* of one or two shards, so a
task never holds more than two shards of a list at once.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabshare.llm.words import (
    Ragged,
    matrix_to_binary,
    chunk_by_weight,
    index_ranges,
    mix64,
    rebatch_by_text_size,
)
from cabshare.operators.skew import materialize_lookup
from cabshare.settings import BROADCAST_ROWS, TASK_ROWS, TILE_ROWS

SKETCH_COLUMNS = "size int, signature binary, prefix array<bigint>, skipped array<int>"

# Prevents floating-point error from rounding an integer bound in the wrong direction.
ROUNDING_TOLERANCE = 1e-7

_SLOT_BITS = 20

# The number of token pairs is quadratic in prefix length, so larger sets use only single-token keys.
_MAX_PAIRED_PREFIX = 256

_BLOCK_ROWS = 30_000
_BLOCK_SIGNATURE_WORDS = 400_000
_INITIAL_PROBE_SIZE = 8

# Within a tile, entries on different sides are compared; _BOTH entries are also self-joined.
_BOTH, _LEFT, _RIGHT = range(3)

_CANDIDATE_SCHEMA = "later binary, earlier binary, gap double"
_PACKED_ENTRY_DTYPE = np.dtype(
    [("tile", "i8"), ("size", "i4"), ("reach", "i4"), ("id_bytes", "i4")]
)


@dataclass(frozen=True)
class Jaccard:
    """Jaccard similarity: sets match if intersection over union is at least ``threshold``."""

    threshold: float

    def reach(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a matching set, given ``overlap`` shared tokens."""
        return F.floor(overlap * (1 + 1 / self.threshold) - size + ROUNDING_TOLERANCE)

    def widest_gap(self) -> float:
        """Return the maximum symmetric difference of a match, as a fraction of the summed sizes."""
        return (1 - self.threshold) / (1 + self.threshold) + ROUNDING_TOLERANCE


@dataclass(frozen=True)
class Overlap:
    """Like ``Jaccard``, but the intersection is divided by the size of the larger set."""

    threshold: float

    def reach(self, overlap: Column, size: Column) -> Column:
        return F.floor(overlap / self.threshold + ROUNDING_TOLERANCE)

    def widest_gap(self) -> float:
        return 1 - self.threshold + ROUNDING_TOLERANCE


SimilarityMeasure = Jaccard | Overlap


def broadcast_token_frequencies(
    texts: DataFrame, tokenize: Callable[[pa.Array], Ragged]
) -> Broadcast:
    """Broadcast a 4 MiB hash table of token counts over ``text``, each reduced by ``TILE_ROWS``.

    Hash collisions can misplace a rare token in the ordering. This affects performance but not
    correctness: the filters are exact as long as all sets use the same token order.
    """
    counts = (
        texts.select("text")
        .mapInArrow(partial(_count_tokens, tokenize), "slot int, n bigint")
        .groupBy("slot")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    frequencies = np.full(1 << _SLOT_BITS, -TILE_ROWS.of(texts), np.float32)
    frequencies[counts["slot"].to_numpy()] += counts["n"].to_numpy()
    return texts.sparkSession.sparkContext.broadcast(frequencies)


def sketch_sets(
    tokens: Ragged, frequencies: np.ndarray, threshold: float, signature_bits: int
) -> dict[str, pa.Array]:
    """Compute the ``SKETCH_COLUMNS`` for each text's token set."""
    encoded = pa.array(tokens.values).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    token_freqs = frequencies[_hash_to_slots(vocabulary)]
    freq_order = np.lexsort((vocabulary, token_freqs))
    rank = np.empty(len(vocabulary), np.int64)
    rank[freq_order] = np.arange(len(vocabulary))

    members = np.sort(tokens.owners() << 32 | rank[encoded.indices.to_numpy()])
    members = members[np.diff(members, prepend=-1) != 0]
    set_idx = members >> 32
    ranks = members & 0xFFFFFFFF
    keys = mix64(vocabulary[freq_order]).view(np.int64)[ranks]
    frequent_mask = ranks >= np.count_nonzero(token_freqs < 0)
    sizes = np.bincount(set_idx, minlength=len(tokens))

    bucket_counts = np.zeros((len(tokens), signature_bits), np.uint8)
    flat_idx = set_idx * signature_bits + (keys & (signature_bits - 1))
    np.add.at(bucket_counts.ravel(), flat_idx, np.uint8(1))
    prefix, skipped = _prefix_keys(
        Ragged.of_sizes(keys, sizes), frequent_mask, threshold
    )
    return {
        "size": pa.array(sizes, pa.int32()),
        "signature": matrix_to_binary(np.packbits(bucket_counts & 1, axis=1)),
        "prefix": prefix.to_arrow(),
        "skipped": skipped.to_arrow(),
    }


def _prefix_keys(
    sets: Ragged, frequent_mask: np.ndarray, threshold: float
) -> tuple[Ragged, Ragged]:
    """Return each set's posting list keys and the number of tokens skipped for each key.

    A rare token is a key by itself. A frequent token forms a composite key with each possible
    second shared token, which is at most one position past the prefix. To cover matches that need
    only one shared token, every set is treated as ending in the sentinel token 0.
    """
    sizes = sets.sizes()
    prefix_lengths = (
        sizes
        + 1
        - np.maximum(np.ceil(threshold * sizes - ROUNDING_TOLERANCE), 1).astype(
            np.int64
        )
    )
    set_idx = np.repeat(np.arange(len(sets)), prefix_lengths)
    first_pos = index_ranges(np.zeros_like(prefix_lengths), prefix_lengths)
    is_frequent = frequent_mask[sets.bounds[set_idx] + first_pos]
    has_single_key = ~is_frequent | (sizes[set_idx] >= threshold * _MAX_PAIRED_PREFIX)
    counts = has_single_key + (is_frequent & (sizes[set_idx] <= _MAX_PAIRED_PREFIX)) * (
        prefix_lengths[set_idx] - first_pos
    )

    second_pos = index_ranges(first_pos + ~has_single_key, counts)
    set_idx = np.repeat(set_idx, counts)
    first_pos = np.repeat(first_pos, counts)
    start = sets.bounds[set_idx]
    keys = sets.values[start + first_pos]
    paired = np.flatnonzero(second_pos > first_pos)
    second_tokens = sets.values.take(start[paired] + second_pos[paired], mode="clip")
    keys[paired] = 3 * keys[paired] + np.where(
        second_pos[paired] < sizes[set_idx[paired]], second_tokens, 0
    )
    n_keys = np.bincount(set_idx, minlength=len(sets))
    skipped = np.maximum(first_pos, second_pos - 1).astype(np.int32)
    return Ragged.of_sizes(keys, n_keys), Ragged.of_sizes(skipped, n_keys)


def explode_prefixes(sets: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Explode each set's ``prefix`` into one entry per key, keeping the other columns.

    The overlap is at most ``size - skipped``, which limits the size of a matching set to ``reach``.
    """
    max_overlap = F.col("size") - F.col("skipped")[F.col("position")]
    return (
        sets.select("*", F.posexplode("prefix").alias("position", "key"))
        .withColumn("reach", measure.reach(max_overlap, F.col("size")))
        .drop("prefix", "skipped", "position")
    )


def likeliest_partners(entries: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return ``later``, ``earlier`` and ``gap`` for a few likely candidates per set.

    ``gap`` is the normalized signature distance, 0 for identical signatures. ``entries`` must also
    have a ``lanes`` column with the number of shards in each posting list. Entries are only
    compared within a shard. A set with any earlier candidate in its shard gets at least one, so
    the output for a cluster of near-duplicates is linear in the cluster size.
    """
    salt = F.pmod(F.xxhash64("id", "key"), F.col("lanes"))
    tiles = entries.withColumns({"tile": F.xxhash64("key", salt), "side": F.lit(_BOTH)})
    return _search_tiles(tiles, _TileIndex.likeliest_pairs, measure)


def find_candidates_in_passes(
    sets: DataFrame, long_lists: DataFrame, measure: Jaccard, n_waves: int
) -> Iterator[DataFrame]:
    """``likeliest_partners`` of ``sets``, for one of ``n_waves`` shares of the lists at a time.

    ``long_lists`` has the ``key`` and ``lanes`` of the lists to cut up. If they are few enough to
    be broadcast, the entries of many lists travel packed in one row, which spares Spark making,
    sorting and converting a row for each.
    """
    if long_lists.count() > BROADCAST_ROWS.of(sets):
        entries = explode_prefixes(sets, measure)
        for wave in range(n_waves):
            wave_entries = entries.where(f"pmod(key, {n_waves}) = {wave}").join(
                long_lists, "key", "left"
            )
            yield likeliest_partners(wave_entries.fillna({"lanes": 1}), measure)
        return
    long_lists_bc = sets.sparkSession.sparkContext.broadcast(long_lists.toArrow())
    n_entries = sets.agg(F.sum(F.size("skipped"))).first()[0] or 0
    n_buckets = n_entries // n_waves // TASK_ROWS.of(sets) + 1

    def search_bucket(bucket: pa.Table) -> pa.Table:
        candidates = _search_partition(
            _TileIndex.likeliest_pairs, measure.widest_gap(), [_unpack_bucket(bucket)]
        )
        schema = pa.schema(
            {"later": pa.binary(), "earlier": pa.binary(), "gap": pa.float64()}
        )
        return pa.Table.from_batches(list(candidates), schema)

    for wave in range(n_waves):
        pack_fn = partial(
            _pack_entries, measure.threshold, long_lists_bc, wave, n_waves, n_buckets
        )
        packed = sets.mapInArrow(
            pack_fn, "bucket int, entries binary, id binary, signature binary"
        )
        yield packed.groupBy("bucket").applyInArrow(search_bucket, _CANDIDATE_SCHEMA)


def _pack_entries(
    threshold: float,
    long_lists: Broadcast,
    wave: int,
    n_waves: int,
    n_buckets: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pack this pass's entries (see ``explode_prefixes``) into one row per batch and bucket.

    All entries of a tile go to the same bucket.
    """
    for batch in batches:
        keys = batch["prefix"].flatten().to_numpy()
        wave_idx = np.flatnonzero(keys % n_waves == wave)
        if not len(wave_idx):
            continue
        keys = keys[wave_idx]
        set_idx = batch["prefix"].value_parent_indices().to_numpy()[wave_idx]

        long_list_idx = (
            pc.index_in(keys, long_lists.value["key"]).fill_null(-1).to_numpy()
        )
        skewed = np.flatnonzero(long_list_idx >= 0)
        salt = np.zeros(len(keys), np.uint64)
        id_key_pairs = zip(
            batch["id"].take(set_idx[skewed]).to_pylist(),
            keys[skewed].tolist(),
            strict=True,
        )
        hashes = mix64(
            np.array(
                [zlib.crc32(set_id, key) for set_id, key in id_key_pairs], np.uint64
            )
        )
        salt[skewed] = hashes % long_lists.value["lanes"].to_numpy()[
            long_list_idx[skewed]
        ].astype(np.uint64)
        tile = mix64(mix64(keys.view(np.uint64)) + salt)

        sort_keys = np.sort(
            (tile % n_buckets).astype(np.int64) << 32 | np.arange(len(tile))
        )
        bucket = sort_keys >> 32
        order = sort_keys & 0xFFFFFFFF
        set_rows = batch.select(["size", "id", "signature"]).take(set_idx[order])
        size = set_rows["size"].to_numpy()
        max_overlap = size - batch["skipped"].flatten().to_numpy()[wave_idx[order]]
        entries = np.empty(len(order), _PACKED_ENTRY_DTYPE)
        entries["tile"], entries["size"] = tile[order], size
        entries["reach"] = np.floor(
            max_overlap * (1 + 1 / threshold) - size + ROUNDING_TOLERANCE
        ).clip(0, 2e9)
        entries["id_bytes"] = pc.binary_length(set_rows["id"])

        bounds = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
        columns = {"entries": matrix_to_binary(entries[:, None])}
        columns |= {name: set_rows[name] for name in ("id", "signature")}
        packed = {
            name: _concat_binary(column, bounds) for name, column in columns.items()
        }
        yield pa.record_batch(
            {"bucket": bucket[bounds[:-1]].astype(np.int32), **packed}
        )


def _concat_binary(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``bounds``."""
    groups = pa.ListArray.from_arrays(bounds.astype(np.int32), values.cast(pa.binary()))
    return pc.binary_join(groups, b"")


def _unpack_bucket(bucket: pa.Table) -> pa.RecordBatch:
    """Unpack a bucket into entries sorted by tile, dropping tiles with only one entry."""
    packed = {
        name: b"".join(bucket[name].to_pylist())
        for name in ("entries", "id", "signature")
    }
    entries = np.frombuffer(packed["entries"], _PACKED_ENTRY_DTYPE)
    order = np.argsort(entries["tile"])
    same_tile = np.diff(entries["tile"][order]) == 0
    order = order[np.r_[False, same_tile] | np.r_[same_tile, False]]

    offsets = np.cumulative_sum(
        entries["id_bytes"], dtype=np.int32, include_initial=True
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed["id"])]
    signatures = np.frombuffer(packed["signature"], np.uint64).reshape(len(entries), -1)
    return pa.record_batch(
        {
            **{name: entries[name][order] for name in ("tile", "size", "reach")},
            "side": np.full(len(order), _BOTH, np.int32),
            "id": pa.Array.from_buffers(pa.binary(), len(entries), buffers).take(order),
            "signature": matrix_to_binary(signatures[order]),
        }
    )


def candidate_pairs(
    entries: DataFrame,
    measure: SimilarityMeasure,
    later_open: bool = False,
    best: int | None = None,
) -> DataFrame:
    """Return ``later`` and ``earlier`` for each pair that passes the filters and has an open entry.

    ``entries`` must also have a boolean ``open`` column; two closed entries are never compared.
    With ``later_open``, only pairs whose later entry is open are returned, and ``best`` limits the
    output to that entry's top-k candidates in each tile.
    """
    tile_rows = TILE_ROWS.of(entries)
    long_lists = (
        entries.groupBy("key")
        .agg(
            F.expr(f"ceil(count_if(open) / {tile_rows}) AS open_lanes"),
            F.expr(f"ceil(count_if(NOT open) / {tile_rows}) AS closed_lanes"),
        )
        .where("open_lanes > 1 OR (open_lanes = 1 AND closed_lanes > 1)")
    )
    tiles = (
        entries.join(materialize_lookup(long_lists), "key", "left")
        .selectExpr(
            "*",
            "if(open, pmod(xxhash64(id), open_lanes),"
            " open_lanes + pmod(xxhash64(id), closed_lanes)) AS lane",
            "explode_outer(sequence(0, open_lanes + if(open, closed_lanes, 0) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "xxhash64(key, least(lane, other), greatest(lane, other)) AS tile",
            f"CASE WHEN lane < other THEN {_LEFT} WHEN lane > other OR NOT open THEN {_RIGHT}"
            f" ELSE {_BOTH} END AS side",
        )
    )
    search_open = partial(_TileIndex.pairs_of_open, best=best)
    search, extra_cols = (
        (search_open, ["open"]) if later_open else (_TileIndex.pairs, [])
    )
    return (
        _search_tiles(tiles, search, measure, *extra_cols)
        .select("later", "earlier")
        .distinct()
    )


def _search_tiles(
    tiles: DataFrame, search, measure: SimilarityMeasure, *extra_cols: str
) -> DataFrame:
    partition_fn = partial(_search_partition, search, measure.widest_gap())
    return (
        tiles.select("tile", "side", "size", "reach", "id", "signature", *extra_cols)
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partition_fn, _CANDIDATE_SCHEMA)
    )


def _search_partition(search, widest_gap: float, batches: Iterator[pa.RecordBatch]):
    for rows in _rebatch_by_tile(batches):
        tile_index = _TileIndex(rows, widest_gap)
        for later, earlier, gap in search(tile_index):
            yield pa.record_batch(
                {
                    "later": tile_index.ids_of(later),
                    "earlier": tile_index.ids_of(earlier),
                    "gap": gap,
                }
            )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile spans two batches."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= _BLOCK_ROWS:
            rows = pa.concat_batches(buffered)
            tile = rows["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tile, tile[-1]))
            buffered = [rows[last_tile_start:]]
            if last_tile_start:
                yield rows[:last_tile_start]
    if sum(map(len, buffered)):
        yield pa.concat_batches(buffered)


class _TileIndex:
    """A batch of entries sorted by tile and size, so each entry's candidates are contiguous."""

    def __init__(self, rows: pa.RecordBatch, widest_gap: float):
        tile = rows["tile"].to_numpy()
        tile_offset = np.concatenate([[0], np.cumsum(tile[1:] != tile[:-1])]) << 40
        self.order = np.argsort(tile_offset + rows["size"].to_numpy())
        self.size, self.reach, self.side = (
            rows[name].to_numpy()[self.order] for name in ("size", "reach", "side")
        )
        self.place, self.last_place = tile_offset + self.size, tile_offset + self.reach
        signature_words = len(rows["signature"][0].as_py()) // 8
        packed = np.frombuffer(
            rows["signature"].buffers()[2], np.uint64, len(rows) * signature_words
        )
        self.signature = packed.reshape(-1, signature_words).take(self.order, axis=0)
        self.rows = rows
        self.widest_gap = widest_gap

    def ids_of(self, indices: np.ndarray) -> pa.Array:
        return self.rows["id"].take(self.order[indices])

    def pairs(self, probe_size: int | None = None):
        """Yield blocks of ``(later, earlier, gap)`` for the pairs that pass all filters."""
        for side in (_BOTH, _LEFT, _RIGHT):
            sources = np.flatnonzero((self.side == side) & (self.reach >= self.size))
            targets = np.flatnonzero((self.side != side) | (side == _BOTH))
            starts = np.searchsorted(targets, sources, "right")
            counts = (
                np.searchsorted(self.place[targets], self.last_place[sources], "right")
                - starts
            )
            counts = counts if probe_size is None else np.minimum(counts, probe_size)
            for chunk in chunk_by_weight(
                counts, _BLOCK_SIGNATURE_WORDS // self.signature.shape[1]
            ):
                candidates = targets[index_ranges(starts[chunk], counts[chunk])]
                yield self._passing(
                    np.repeat(sources[chunk], counts[chunk]), candidates
                )

    def pairs_of_open(self, best: int | None):
        """Yield ``pairs`` whose later entry is ``open``, limited to the top ``best`` each if set."""
        is_open = self.rows["open"].to_numpy(zero_copy_only=False)[self.order]
        blocks = (
            [column[is_open[block[0]]] for column in block] for block in self.pairs()
        )
        if best is None:
            yield from blocks
            return
        top_pairs = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for block in blocks:
            later, earlier, gap = map(
                np.concatenate, zip(top_pairs, block, strict=True)
            )
            order = np.lexsort((gap, later))
            top_idx = order[
                np.arange(len(order)) - np.searchsorted(later[order], later[order])
                < best
            ]
            top_pairs = later[top_idx], earlier[top_idx], gap[top_idx]
        yield top_pairs

    def likeliest_pairs(self):
        """Yield one earlier candidate for each entry that has any.

        An initial probe of the next few entries matches most members of a near-duplicate cluster.
        Matched entries are then not compared with each other in the full scan.
        """
        best_gap = np.full(len(self.size), np.inf)
        best_candidate = np.zeros(len(self.size), np.int64)
        for probe_size in (_INITIAL_PROBE_SIZE, None):
            for later, earlier, gap in self.pairs(probe_size):
                np.minimum.at(best_gap, later, gap)
                is_best = gap == best_gap[later]
                best_candidate[later[is_best]] = earlier[is_best]
            matched = np.flatnonzero(best_gap < np.inf)
            self.side[matched] = _RIGHT
        yield matched, best_candidate[matched], best_gap[matched]

    def _passing(self, small: np.ndarray, large: np.ndarray):
        size_ok = self.size[small] <= self.reach[large]
        small, large = small[size_ok], large[size_ok]
        diff_bits = self.signature.take(small, axis=0) ^ self.signature.take(
            large, axis=0
        )
        gap = np.bitwise_count(diff_bits).sum(axis=1) / (
            self.size[small] + self.size[large]
        )
        signature_ok = gap <= self.widest_gap
        small = small[signature_ok]
        large = large[signature_ok]
        gap = gap[signature_ok]

        rank = np.zeros(len(self.size), np.int64)
        rank[small] = rank[large] = 1
        paired_idx = np.flatnonzero(rank)
        rank[paired_idx] = pc.rank(
            self.ids_of(paired_idx), tiebreaker="dense"
        ).to_numpy()
        later = np.where(rank[small] > rank[large], small, large)
        ids_differ = rank[small] != rank[large]
        return later[ids_differ], (small + large - later)[ids_differ], gap[ids_differ]


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _SLOT_BITS)).view(np.int64)


def _count_tokens(
    tokenize: Callable[[pa.Array], Ragged], batches: Iterator[pa.RecordBatch]
):
    counts = np.zeros(1 << _SLOT_BITS, np.int64)
    for batch in rebatch_by_text_size(batches):
        np.add.at(counts, _hash_to_slots(tokenize(batch["text"]).values), 1)
    used_slots = np.flatnonzero(counts)
    yield pa.record_batch(
        {"slot": used_slots.astype(np.int32), "n": counts[used_slots]}
    )
