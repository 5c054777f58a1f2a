"""Align two sequences of hashes."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

_STRIP_ROWS = 512
_NARROWEST_BAND = 128


class LocalAlignment(NamedTuple):
    """An alignment score and its word span in the passage, ``start`` to ``end`` (exclusive)."""

    score: int
    start: int
    end: int


def smith_waterman(query: np.ndarray, passage: np.ndarray) -> LocalAlignment:
    """Return the best local alignment, computing the score matrix one row at a time.

    Each cell is packed as ``score * scale + start_column``, so the start position can be recovered
    without a traceback. Horizontal gaps are computed with a cumulative maximum.
    """
    scale = len(passage) + 1
    initial_row = np.arange(scale)
    gap_penalties = GAP * scale * initial_row
    row, best = initial_row, LocalAlignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, initial_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(row.argmax())
        score, start = divmod(int(row[end]), scale)
        if score > best.score:
            best = LocalAlignment(score, start, end)
    return best


def has_min_matches(a: list[int], b: list[int], min_matches: int) -> bool:
    """Check whether ``a`` and ``b`` have a common subsequence of at least ``min_matches`` elements.

    Near-duplicates align within a narrow band, so the band is widened only while the result is
    inconclusive.
    """
    if min(len(a), len(b)) < min_matches:
        return False
    max_band = max(len(a), len(b)) - min_matches
    band = abs(len(a) - len(b)) + _NARROWEST_BAND
    while banded_matches(a, b, min(band, max_band)) < min_matches:
        if band >= max_band:
            return False
        band *= 8
    return True


def banded_matches(a: list[int], b: list[int], band: int) -> int:
    """Return the longest common subsequence (LCS) length within about ``band`` of the diagonal.

    Only cells inside the band are computed, one strip of rows at a time. Each row is a bit vector
    with a zero in every column where the LCS length increases (Crochemore et al., 2001).
    """
    low = high = row_bits = prefix_matches = 0
    for strip_start in range(0, len(a), _STRIP_ROWS):
        strip = a[strip_start : strip_start + _STRIP_ROWS]
        n_dropped = min(max(strip_start - band, 0), high) - low
        n_added = min(strip_start + len(strip) + band, len(b)) - high
        prefix_matches += n_dropped - (row_bits & ((1 << n_dropped) - 1)).bit_count()
        row_bits = (row_bits | ((1 << n_added) - 1) << (high - low)) >> n_dropped
        low, high = low + n_dropped, high + n_added

        match_masks = dict.fromkeys(strip, 0)
        for column, element in enumerate(b[low:high]):
            if element in match_masks:
                match_masks[element] |= 1 << column
        window_mask = (1 << (high - low)) - 1
        for element in strip:
            match_bits = row_bits & match_masks[element]
            row_bits = ((row_bits + match_bits) | (row_bits - match_bits)) & window_mask
    return prefix_matches + high - low - row_bits.bit_count()
