"""A counting quotient filter of 64-bit fingerprints (Pandey, Bender, Johnson and Patro, 2017)."""

from collections.abc import Iterable
from typing import NamedTuple, Self

import numpy as np

from tillflow.llm.batches import find_run_starts


class QuotientFilter(NamedTuple):
    """Fingerprints and their counts, serialized as columns that Spark can shuffle.

    A fingerprint's leading `quotient_bits` select its home slot, and only the remainder is stored.
    Remainders with the same quotient form a sorted run, starting at the home slot or right after
    the previous run. The `occupied` bit vector marks home slots that have a run, and `run_ends`
    marks the last slot of each run. The n-th occupied slot corresponds to the n-th run, so
    fingerprints can be reconstructed losslessly.
    """

    quotient_bits: int
    occupied: bytes
    run_ends: bytes
    remainders: bytes
    counts: bytes

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> Self:
        """Build a filter from a non-empty array of fingerprints. `counts` defaults to 1 for each."""
        # A stable sort detects presorted runs and only has to merge them.
        order = np.argsort(fingerprints, kind="stable")
        group_starts = find_run_starts(fingerprints[order])
        counts = np.ones(len(order), np.uint64) if counts is None else counts[order]
        fingerprints = fingerprints[order[group_starts]]

        quotient_bits = len(fingerprints).bit_length()
        quotients = (fingerprints >> np.uint64(64 - quotient_bits)).astype(np.int64)
        indices = np.arange(len(quotients))
        slots = np.maximum.accumulate(quotients - indices) + indices
        occupied, run_ends = np.zeros((2, slots[-1] + 1), bool)
        remainders, slot_counts = np.zeros((2, slots[-1] + 1), np.uint64)
        occupied[quotients] = True
        run_ends[slots[find_run_starts(quotients) - 1]] = True
        remainders[slots] = fingerprints & np.uint64((1 << 64 - quotient_bits) - 1)
        slot_counts[slots] = np.add.reduceat(counts, group_starts)
        arrays = np.packbits(occupied), np.packbits(run_ends), remainders, slot_counts
        return cls(quotient_bits, *(array.tobytes() for array in arrays))

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing the counts of matching fingerprints."""
        fingerprints, counts = zip(*(qf.entries() for qf in filters), strict=True)
        return cls.of(np.concatenate(fingerprints), np.concatenate(counts))

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints in ascending order, along with their counts."""
        counts = np.frombuffer(self.counts, np.uint64)
        slots = np.flatnonzero(counts)
        quotients = _set_bit_indices(self.occupied)[
            np.searchsorted(_set_bit_indices(self.run_ends), slots)
        ]
        high_bits = quotients.astype(np.uint64) << np.uint64(64 - self.quotient_bits)
        return (
            high_bits | np.frombuffer(self.remainders, np.uint64)[slots],
            counts[slots],
        )


def _set_bit_indices(bit_vector: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bit_vector, np.uint8)))
