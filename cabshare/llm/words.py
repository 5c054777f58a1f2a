"""Tokenise Arrow batches of text into arrays of word hashes on the executors.

A word is a lower-cased run of letters and digits. Every non-ASCII character outside the punctuation
blocks counts as a letter, and each Chinese or Japanese character is a separate word.
Words are compared by 64-bit hashes.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_WORD_BYTE_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ragged:
    """A ragged array with one row per text: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, values: np.ndarray, bounds: np.ndarray):
        self.values = values
        self.bounds = bounds

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes)]))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes())

    def heads(self, counts: np.ndarray) -> "Ragged":
        """Return the first ``counts[i]`` values of each row ``i``."""
        return Ragged.of_sizes(
            self.values[index_ranges(self.bounds[:-1], counts)], counts
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row; integers wrap around on overflow."""
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.sizes() > 0
        totals[non_empty] = np.add.reduceat(self.values, self.bounds[:-1][non_empty])
        return totals

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting unsigned values as signed for Spark."""
        signed = self.values.view(f"i{self.values.itemsize}")
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), signed)


def index_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def chunk_by_weight(weights: np.ndarray, chunk_weight: int) -> Iterator[slice]:
    """Split a sequence into slices weighing at most ``chunk_weight`` plus their first item."""
    chunk_ids = np.cumsum(weights, dtype=np.int64) // chunk_weight
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(weights),
    ]
    return (slice(start, end) for start, end in pairwise(boundaries))


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``size`` bytes of text each, to keep intermediate arrays small."""
    for batch in batches:
        for rows in chunk_by_weight(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), size
        ):
            yield batch[rows]


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    width = matrix.shape[1] * matrix.itemsize
    buffers = [None, pa.py_buffer(matrix.tobytes())]
    return pa.Array.from_buffers(pa.binary(width), len(matrix), buffers).cast(
        pa.binary()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def split_words(texts: pa.Array) -> Ragged:
    """Tokenise each text and return its word hashes in order."""
    lowered = utf8_bytes(pc.utf8_lower(texts))
    padded = lowered.values.tobytes() + bytes(8)
    starts, ends = _word_spans(padded, lowered.bounds)
    return Ragged(
        _hash_spans(padded, starts, ends), np.searchsorted(starts, lowered.bounds)
    )


def hash_word_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash each text's word n-grams in order; texts with fewer than ``n`` words yield none."""
    count = max(len(words.values) - n + 1, 0)
    ngrams = words.values[:count]
    for shift in range(1, n):
        ngrams = ngrams * _HASH_MULTIPLIER + words.values[shift : shift + count]
    return Ragged(mix64(ngrams), words.bounds).heads(
        np.maximum(words.sizes() - n + 1, 0)
    )


def label_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Make duplicate hashes in one text distinct by adding their zero-based occurrence index."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes
    occurrence_idx = np.arange(len(hashes)) - np.searchsorted(
        sorted_hashes, sorted_hashes
    )
    labelled = np.empty_like(hashes)
    labelled[np.argsort(hashes, kind="stable")] = sorted_hashes + occurrence_idx.astype(
        np.uint64
    )
    return labelled


def _word_spans(
    padded: bytes, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(padded, np.uint8)
    in_word = np.frombuffer(padded.translate(_WORD_BYTE_TABLE), bool).copy()
    is_boundary = np.zeros(len(data), bool)
    is_boundary[text_bounds] = True

    # Identify Unicode blocks by the first two bytes of each character's UTF-8 encoding.
    lead_offsets = np.flatnonzero((data == 0xC2) | (data >= 0xE2))
    block = data[lead_offsets].astype(np.int32) << 8 | data[lead_offsets + 1]
    latin_symbols = lead_offsets[block < 0xC300]
    punctuation = lead_offsets[np.isin(block, (0xE280, 0xE281, 0xE380))]
    ideographs = lead_offsets[(block > 0xE380) & (block < 0xEA00)]
    in_word[latin_symbols[:, None] + np.arange(2)] = False
    in_word[punctuation[:, None] + np.arange(3)] = False
    is_boundary[ideographs] = is_boundary[ideographs + 3] = True

    is_boundary[1:] |= in_word[1:] != in_word[:-1]
    boundaries = np.flatnonzero(is_boundary)
    word_idx = np.flatnonzero(in_word[boundaries])
    return boundaries[word_idx], boundaries[word_idx + 1]


def _hash_spans(padded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words in vectorised 8-byte steps; the rare words over 32 bytes are hashed one by one."""
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    pending = np.flatnonzero(lengths > 8)
    for offset in (8, 16, 24):
        remaining = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = pending[remaining > 8]
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            padded[starts[word_idx] : ends[word_idx]]
        )
    return hashes
