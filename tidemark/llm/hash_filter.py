"""A set of 64-bit hashes of any size as a bit array of fixed size, to send to all tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The bit array has SLICES * SLICE_BITS bits, 16 MB.
SLICES, SLICE_BITS = 64, 1 << 21


@dataclass(frozen=True)
class HashFilter:
    """A set of hashes as a bit array; it may hold others by chance."""

    bits: np.ndarray

    @staticmethod
    def places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slice of each hash and the two bits that stand for it there."""
        low = np.uint64(SLICE_BITS - 1)
        return hashes >> np.uint64(58), (hashes >> np.uint64(3)) & low, (hashes >> np.uint64(27)) & low

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        part, one, other = self.places(hashes)
        start = part * np.uint64(SLICE_BITS)
        found = np.ones(len(hashes), dtype=bool)
        for place in (start + one, start + other):
            found &= (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
        return found

    @classmethod
    def of(cls, hashes: DataFrame) -> HashFilter:
        """The filter of a one-column table; every task sets the bits of its slices."""

        def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, np.ndarray] = {}
            for batch in batches:
                part, one, other = cls.places(batch.column(0).to_numpy().view(np.uint64))
                for k in np.unique(part).tolist():
                    bits = parts.setdefault(k, np.zeros(SLICE_BITS, dtype=bool))
                    bits[one[part == k]] = True
                    bits[other[part == k]] = True
            for k, bits in parts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k], pa.int32()), pa.array([np.packbits(bits, bitorder="little").tobytes()])], names=["slice", "bits"])

        name = hashes.columns[0]
        found = hashes.repartition(SLICES, F.shiftrightunsigned(name, 58)).mapInArrow(fill, "slice int, bits binary")
        bits = np.zeros((SLICES, SLICE_BITS // 8), np.uint8)
        for row in found.collect():
            bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(bits.ravel())

    def __or__(self, other: HashFilter) -> HashFilter:
        return HashFilter(self.bits | other.bits)
