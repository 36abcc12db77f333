"""Whole columns of text as flat NumPy arrays.

Arrow hands a column of strings over as one run of UTF-8 bytes with offsets.
The helpers here find words and hash spans of that run for all rows at once,
so the operators need no loop over words. A batch is worked through in
slices of a few megabytes, which bounds memory whatever the batch size; only a
single text longer than that makes a longer slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20
#: Spans are hashed this many bytes at a time, which keeps the numbers in the processor's cache.
HASHED_BYTES = 1 << 16
BASE = 0x9E3779B97F4A7C15 | 3
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Any fixed random odd numbers serve: one for each byte value, and two sets for the places in a span.
PLACES = 1 << 12
BYTE_CODES, NEAR, FAR = (np.random.default_rng(seed).integers(1, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
                         for seed, n in ((7, 256), (8, PLACES), (9, PLACES)))
#: Places below ``PLACES`` keep their near number alone.
FAR[0] = 1


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The texts of an Arrow array: ``data`` holds their bytes, text ``i`` from
    ``ends[i]`` to ``ends[i + 1]``. A null is an empty text."""

    def __init__(self, array: pa.Array):
        array = array.cast(pa.large_string()).fill_null("")
        _, offsets, data = array.buffers()
        ends = np.frombuffer(offsets, np.int64)[array.offset:array.offset + len(array) + 1]
        first, last = (int(ends[0]), int(ends[-1])) if len(array) else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[first:last] if last > first else np.zeros(0, np.uint8)
        self.ends = ends - first if len(array) else np.zeros(1, np.int64)
        self.n = len(array)

    def lower(self) -> Texts:
        """The same texts with A-Z in lower case."""
        self.data = LOWER[self.data]
        return self

    def count(self, marked: np.ndarray) -> np.ndarray:
        """How many marked bytes each text has."""
        return per_group(marked, self.ends)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of marked bytes, which end where a text ends: their starts, their
        ends, and for each text the position of its first run."""
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        cuts = self.ends[(self.ends > 0) & (self.ends < len(inside))]
        before[cuts], after[cuts - 1] = False, False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.ends)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs without ASCII white space."""
        return self.spans(~SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes. Spans are in order, don't overlap and aren't empty.

        It is the sum of the bytes' codes, each times a random number for its place. The text is
        worked through in blocks, so a span of any length needs no more memory.
        """
        out = (ends - starts).astype(np.uint64)
        for low in range(0, len(self.data), HASHED_BYTES):
            high = min(low + HASHED_BYTES, len(self.data))
            a, b = np.searchsorted(ends, low, "right"), np.searchsorted(starts, high)
            if a == b:
                continue
            place = np.arange(low, high) - np.repeat(starts[a:b], np.diff(np.concatenate([[low], starts[a + 1:b], [high]])))
            values = np.zeros(high - low + 1, np.uint64)
            np.multiply(BYTE_CODES[self.data[low:high]], NEAR[place % PLACES], out=values[:-1])
            if place.max() >= PLACES:
                values[:-1] *= FAR[place // PLACES % PLACES] + (place // PLACES**2).astype(np.uint64) * np.uint64(BASE - 1)
            cuts = np.clip(np.column_stack([starts[a:b], ends[a:b]]).ravel(), low, high) - low
            out[a:b] += np.add.reduceat(values, cuts)[::2]
        return mix(out)


def per_group(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the groups that ``ends`` cuts them into."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[ends[1:]] - sums[ends[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` words in a row, for the words of many texts.

    ``first`` cuts the words into texts. Returns the position of each window's first
    word and the window's hash; texts with fewer words have none.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(BASE) + hashes[k:n + k]
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    keep = np.flatnonzero(left >= size)
    return keep, mix(out[keep])


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``size`` bytes of text each."""
    sizes = np.cumsum(pc.binary_length(batch.column(column).fill_null("")).to_numpy().astype(np.int64))
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, done + size, "right")))
        yield batch.slice(at, to - at)
        at = to


def map_texts(docs: DataFrame, work: Callable[[pa.RecordBatch], list], fields: str,
              keep: list[str] | None = None, text: str = "text", after: Callable[[], None] | None = None) -> DataFrame:
    """Compute columns from each row's text.

    ``work`` takes a slice of rows and returns one Arrow or NumPy array for each of
    ``fields`` (a DDL string). The result has the columns ``keep`` (all by default)
    and then ``fields``; a kept column named like a new one gives way to it. ``after`` runs when a task ends.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in taken]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    names = kept + new.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch, text):
                    made = [x if isinstance(x, (pa.Array, pa.ChunkedArray)) else pa.array(x) for x in work(part)]
                    yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + made, names=names)
        finally:
            if after:
                after()

    needed = docs if keep is None else docs.select(*dict.fromkeys([*keep, text]))
    return needed.mapInArrow(run, schema)
