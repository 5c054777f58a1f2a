"""Columnar NumPy representation of one task's pickups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Points(NamedTuple):
    """Trip ids, pickup coordinates and the dense rank of ``pickup_datetime``."""

    ids: np.ndarray
    x: np.ndarray
    y: np.ndarray
    time: np.ndarray

    @classmethod
    def of(cls, trips: pa.Table) -> "Points":
        ranks = pc.rank(trips["pickup_datetime"].combine_chunks(), tiebreaker="dense")
        return cls(
            trips["trip_id"].to_numpy(),
            trips["pickup_longitude"].to_numpy(),
            trips["pickup_latitude"].to_numpy(),
            ranks.to_numpy().astype(np.int32),
        )

    @property
    def size(self) -> int:
        return len(self.ids)

    def take(self, index) -> "Points":
        return Points(self.ids[index], self.x[index], self.y[index], self.time[index])

    def as_rows(self) -> "Points":
        """Reshape to column vectors, so comparisons with other points broadcast to a matrix."""
        return self.take((slice(None), None))

    def distance_to(self, other: "Points") -> np.ndarray:
        return length(self.x - other.x, self.y - other.y)

    def can_share(self, other: "Points", radius: float) -> np.ndarray:
        return (self.distance_to(other) < radius) & (self.time != other.time)


def length(dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
    """Return the Euclidean norm, bitwise identical to ``functions.geo.planar_distance``."""
    return np.sqrt(dy * dy + dx * dx)
