"""Working on Arrow batches of texts inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 256


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about `size` bytes of `text`, which bounds the arrays made of them."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_runs(
            np.cumsum(lengths + _ROW_BYTES, dtype=np.int64) // size
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def iter_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Start and end of each run of equal values."""
    return pairwise([*find_run_starts(values).tolist(), len(values)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where parts of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after another."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a space, and the bounds of the texts in them."""
    spaced = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    bounds = lengths_to_offsets(pc.binary_length(spaced).to_numpy())
    return np.frombuffer(spaced.buffers()[2], np.uint8, bounds[-1]), bounds


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of `data`, cut at `bounds`, which count its items."""
    buffers = [None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


class WordIndex:
    """The words of some texts, numbered through. Words are parted by ASCII white space.

    The words of text `n` are those from `first[n]` to before `first[n + 1]`.
    """

    def __init__(self, texts: pa.Array):
        data, bounds = concat_text_bytes(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        edge = np.diff(in_word, prepend=False)
        starts, ends = np.flatnonzero(edge).reshape(-1, 2).T
        self.first = np.searchsorted(starts, bounds)
        self.counts = np.diff(self.first)
        self._bounds = lengths_to_offsets(ends - starts + 1)
        joined = data[in_word | edge]
        joined[self._bounds[1:] - 1] = 0x20
        self._joined = joined.tobytes()

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """For each range of words, none of them empty, its words joined by single spaces."""
        cuts = map(
            slice, self._bounds[starts].tolist(), (self._bounds[ends] - 1).tolist()
        )
        return map(self._joined.__getitem__, cuts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
        """The XXH64 of each of the `phrases`."""
        digests = map(
            xxhash.xxh64_intdigest, self.phrases(starts, ends), [seed] * len(starts)
        )
        return np.fromiter(digests, np.uint64, len(starts))
