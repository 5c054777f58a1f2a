"""Byte-level prediction by partial matching (PPM), escape method C with exclusion (Moffat, 1990).

Each n-gram is packed into one integer, with the current byte in the lowest position and its context
above it. Texts are left-padded with 0xFF, which never occurs in UTF-8.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cabshare.llm.words import Ragged, utf8_bytes

MAX_ORDER = 6

_PADDING_BYTE = 0xFF
_BLOCK_BYTES = 1 << 21


def iter_ngram_blocks(texts: pa.Array, order: int) -> Iterator[Ragged]:
    """Yield the n-gram ending at each byte, in blocks of bounded size regardless of text length."""
    encoded = utf8_bytes(texts)
    padded = np.insert(
        encoded.values, np.repeat(encoded.bounds[:-1], order), _PADDING_BYTE
    )
    windows = np.ndarray(
        len(padded), ">i8", bytes(7) + padded.tobytes() + bytes(1), strides=(1,)
    )
    offset = 0
    for start in range(0, len(padded), _BLOCK_BYTES):
        block = slice(start, start + _BLOCK_BYTES)
        ngrams = (windows[block] & _low_bytes_mask(order + 1))[
            padded[block] != _PADDING_BYTE
        ]
        yield Ragged(ngrams, np.clip(encoded.bounds - offset, 0, len(ngrams)))
        offset += len(ngrams)


class ContextTree:
    """Static n-gram counts for one language. A context's parent drops its oldest byte."""

    def __init__(self, depths: np.ndarray, ngrams: np.ndarray, counts: np.ndarray):
        """Build the tree from one row per (context, next byte); ``depths`` are context lengths."""
        order = np.argsort(depths << 56 | ngrams)
        depths, ngrams = depths[order], ngrams[order]
        self.grams = depths << 56 | ngrams
        self.counts = counts[order]
        self.contexts, context_starts, self.n_symbols = np.unique(
            self.grams >> 8, return_index=True, return_counts=True
        )
        self.totals = np.add.reduceat(self.counts, context_starts)
        parent_idx, _ = _lookup_sorted(
            self.grams, (depths - 1) << 56 | ngrams & _low_bytes_mask(depths)
        )
        self.totals_in_parent = np.add.reduceat(self.counts[parent_idx], context_starts)

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each n-gram.

        If the byte was never observed in a context, the model escapes to the parent context. The
        escape count is the number of distinct bytes observed, and those bytes are then excluded
        from the parent. Escaping from the root gives a uniform distribution over the remaining bytes.
        """
        bits = np.zeros(len(ngrams))
        excluded_total, excluded_symbols = np.zeros((2, len(ngrams)), np.int64)
        pending = np.ones(len(ngrams), bool)
        for depth in range(order, -1, -1):
            rows = np.flatnonzero(pending)
            keys = depth << 56 | ngrams[rows] & _low_bytes_mask(depth + 1)
            node, context_found = _lookup_sorted(self.contexts, keys >> 8)
            rows = rows[context_found]
            keys = keys[context_found]
            node = node[context_found]
            edge, symbol_found = _lookup_sorted(self.grams, keys)
            escape_count = self.n_symbols[node] - excluded_symbols[rows]
            total = self.totals[node] - excluded_total[rows] + escape_count
            symbol_count = np.where(symbol_found, self.counts[edge], escape_count)
            bits[rows] += np.log2(np.maximum(total, 1) / np.maximum(symbol_count, 1))
            excluded_total[rows] = self.totals_in_parent[node]
            excluded_symbols[rows] = self.n_symbols[node]
            pending[rows[symbol_found]] = False
        bits[pending] += np.log2(256 - excluded_symbols[pending])
        return bits


def _low_bytes_mask(count):
    return (1 << 8 * count) - 1


def _lookup_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return indices, table[indices] == keys
