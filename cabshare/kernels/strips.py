"""Batched radius searches over trips indexed by latitude strip.

Within a strip, trips are sorted by longitude. Those guaranteed to be inside a circle then form one
contiguous range, with a short range of boundary candidates at either end. Exact distances are
computed only for the candidates. Strips get thinner as a group grows, so the fraction of
candidates keeps decreasing.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from cabshare.kernels.points import length

# Coordinates are quantized down to this many steps per radius. The margin covers the error.
_QUANTIZATION_STEPS = 4096
_MARGIN_STEPS = 2
# Quantized coordinates are clamped to leave the high bits of the sort key for the strip index.
_KEY_BITS = 40
_MAX_STEP = 1 << (_KEY_BITS - 2)

_CHUNK_PAIRS = 1 << 15


class Crowd(NamedTuple):
    """A batch of trips with integer group ids and pickup times encoded as small integer ranks.

    Each trip in ``probes`` is compared with the ``members`` of its group. Both hold indexes of
    trips with finite coordinates.
    """

    group: np.ndarray
    time: np.ndarray
    x: np.ndarray
    y: np.ndarray
    probes: np.ndarray
    members: np.ndarray

    def where(self, mask: np.ndarray) -> "Crowd":
        probes, members = (trips[mask[trips]] for trips in (self.probes, self.members))
        return self._replace(probes=probes, members=members)


def iter_annulus_pairs(
    crowd: Crowd, inner: float, outer: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the earlier trip, later trip and distance of pairs ``inner`` to ``outer`` apart.

    Each pair is emitted from its southern trip, so both trips must be probes that are compared
    with the other, though not necessarily in the same ``Crowd``.
    """
    strips = _StripIndex(crowd, inner, outer)
    for strip_offset in range(strips.reach + 1):
        for probe, member in strips.doubtful(*strips.stretches(strip_offset)):
            dy = crowd.y[member] - crowd.y[probe]
            distance = length(crowd.x[member] - crowd.x[probe], dy)
            dt = crowd.time[member] - crowd.time[probe]
            selected = (
                (inner <= distance)
                & (distance <= outer)
                & (distance < np.inf)
                & (dt != 0)
            )
            if strip_offset == 0:
                selected &= (dy > 0) | ((dy == 0) & (dt > 0))
            selected = np.flatnonzero(selected)
            probe, member = probe[selected], member[selected]
            swap_offset = (dt[selected] < 0) * (member - probe)
            yield probe + swap_offset, member - swap_offset, distance[selected]


def count_pairs(crowd: Crowd) -> int:
    """Count the pairs of a probe and a later member of its group, regardless of distance."""
    key = (crowd.group << _KEY_BITS) + crowd.time
    probe_keys = np.sort(key[crowd.probes])
    member_keys = np.sort(key[crowd.members])
    group_end = probe_keys | ((1 << _KEY_BITS) - 1)
    return int(
        (
            np.searchsorted(member_keys, group_end)
            - np.searchsorted(member_keys, probe_keys, "right")
        ).sum()
    )


def count_neighbors(
    crowd: Crowd, radius: float, later_only: bool = False
) -> np.ndarray:
    """Count the members closer than ``radius`` to each trip, as two rows: later, then earlier."""
    later, earlier = counts = np.zeros((2, len(crowd.time)), np.int64)
    if not (radius > 0 and len(crowd.probes) and len(crowd.members)):
        return counts
    strips = _StripIndex(crowd, radius, radius)
    time_index = _WaveletMatrix(crowd.time[strips.members], int(crowd.time.max()) + 1)
    for strip_offset in range(-strips.reach, strips.reach + 1):
        probes, bounds = strips.stretches(strip_offset)
        for probe, member in strips.doubtful(probes, bounds):
            dx = crowd.x[member] - crowd.x[probe]
            dy = crowd.y[member] - crowd.y[probe]
            dt = (crowd.time[member] - crowd.time[probe]) * (length(dx, dy) < radius)
            np.add.at(later, probe.compress(dt > 0), 1)
            if not later_only:
                np.add.at(earlier, probe.compress(dt < 0), 1)
        non_empty = np.flatnonzero(bounds[1] < bounds[2])
        probes = probes[non_empty]
        interior = bounds[1:3].take(non_empty, axis=1)
        later[probes] += (
            interior[1]
            - interior[0]
            - time_index.below(interior, crowd.time[probes] + 1)
        )
        if not later_only:
            earlier[probes] += time_index.below(interior, crowd.time[probes])
    return counts


class _WaveletMatrix:
    """A wavelet matrix that counts values below a threshold in any range, in one step per bit."""

    def __init__(self, values: np.ndarray, max_threshold: int):
        self._places = len(values) + 1
        self._levels = []
        for bit in reversed(range(max_threshold.bit_length())):
            is_zero = (values >> bit & 1) == 0
            zero_positions = np.cumulative_sum(is_zero, include_initial=True)
            one_positions = (
                zero_positions[-1] + np.arange(self._places) - zero_positions
            )
            self._levels.append((bit, np.concatenate([zero_positions, one_positions])))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def below(self, bounds: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Count the elements of ``values[bounds[0]:bounds[1]]`` less than each threshold."""
        count = np.zeros_like(thresholds)
        remaining = bounds[1] - bounds[0]
        for bit, next_position in self._levels:
            threshold_bit = thresholds >> bit & 1
            bounds = next_position.take(bounds + threshold_bit * self._places)
            matching = bounds[1] - bounds[0]
            count += threshold_bit * (remaining - matching)
            remaining = matching
        return count


class _StripIndex:
    """Trips sorted by strip, for searches between two radii that span ``reach`` strips."""

    def __init__(self, crowd: Crowd, inner: float, outer: float):
        sizes = np.bincount(crowd.group[crowd.members])
        self.reach = max(int(np.sqrt(sizes @ sizes / max(sizes.sum(), 1)) / 10), 1)
        self._height = -(-(_QUANTIZATION_STEPS + _MARGIN_STEPS) // self.reach)
        self._inner = _QUANTIZATION_STEPS * inner / outer if outer < np.inf else 0.0

        scaled = np.nan_to_num(
            np.array([crowd.x, crowd.y]) / (outer / _QUANTIZATION_STEPS)
        )
        x, y = np.floor(scaled.clip(-_MAX_STEP, _MAX_STEP)).astype(np.int64)
        self._unclamped = (
            np.maximum(abs(x), abs(y)) < _MAX_STEP - 2 * _QUANTIZATION_STEPS
        )
        strip, self._offset = np.divmod(y, self._height)
        strip += crowd.group << _KEY_BITS
        self._strips, self._strip = np.unique(strip, return_inverse=True)
        self._x, key = x, (self._strip << _KEY_BITS) + x
        self._probes = crowd.probes[np.argsort(key[crowd.probes])]
        self.members = crowd.members[np.argsort(key[crowd.members])]
        self._keys = key[self.members]

    def stretches(self, strip_offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the probes with a strip ``strip_offset`` to the north, and four bounds for each.

        The bounds index into ``members``. Members between the middle two are closer than the inner
        radius. Members of that strip outside the first and last are farther than the outer radius.
        """
        target = np.searchsorted(self._strips, self._strips + strip_offset)
        exists = self._strips.take(target, mode="clip") == self._strips + strip_offset
        probes = self._probes[exists[self._strip[self._probes]]]

        south = strip_offset * self._height - np.arange(self._height)
        north = south + self._height - 1
        min_dy = np.maximum(np.maximum(south, -north) - _MARGIN_STEPS, 0)
        max_dy = np.maximum(-south, north) + _MARGIN_STEPS
        y_offset = self._offset[probes]
        outer_dx = (_half_chord(_QUANTIZATION_STEPS, min_dy) + 1 + _MARGIN_STEPS)[
            y_offset
        ]
        inner_dx = np.maximum(_half_chord(self._inner, max_dy) - _MARGIN_STEPS, 0)[
            y_offset
        ]
        inner_dx *= self._unclamped[probes]
        centre_key = (target[self._strip[probes]] << _KEY_BITS) + self._x[probes]
        return probes, np.searchsorted(
            self._keys, centre_key + [-outer_dx, -inner_dx, inner_dx, outer_dx]
        )

    def doubtful(
        self, probes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield bounded chunks of (probe, member) pairs from the outer ranges of ``stretches``."""
        probes = np.tile(probes, 2)
        stop = bounds[1::2].ravel()
        sizes = stop - bounds[::2].ravel()
        offsets = np.cumulative_sum(sizes, include_initial=True)
        shift = stop - offsets[1:]
        splits = np.searchsorted(offsets, np.arange(0, offsets[-1], _CHUNK_PAIRS))
        for low, high in pairwise(np.unique(np.r_[splits, len(sizes)]).tolist()):
            idx = shift[low:high].repeat(sizes[low:high]) + np.arange(
                offsets[low], offsets[high]
            )
            yield probes[low:high].repeat(sizes[low:high]), self.members[idx]


def _half_chord(radius: float, height: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(radius**2 - height**2, 0)).astype(np.int64)
