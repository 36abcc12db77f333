"""Product codes of embedding vectors: a short code for each vector instead of its components.

Every vector is quantised and cut into equal parts, and each part is replaced by the index of the nearest entry of
that position's codebook. Codebooks are improved in rounds (Lloyd's algorithm). The exact distance of each part to its
entry is stored between rounds. If that entry didn't move, no other unmoved entry can have become nearer, so the part
is compared with the moved entries alone; only parts whose own entry moved are compared with all. Distances are whole
numbers below 2^53, so comparisons and ties (the lower index wins) are exact.

Vectors that are null, empty or hold a null, NaN or infinite component are left out. Equal vectors get equal codes. Rows
without a key are encoded, but never start a codebook entry. Without any vector the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from loanlens.llm.vectors import EXACT, SCALE, blocks, lists, matrix, saved, whole

#: Groups whose totals are sent to every task; with more of them the totals are joined by a shuffle.
BROADCAST_GROUPS = 100_000
#: Parts into which each group is split when its total is joined by a shuffle.
SALTS = 32


@dataclass
class Coded:
    """``rows`` with ``code`` (entry indexes, one array item a part) and ``error`` (squared distance), and the
    codebooks: part position, entry, component."""

    rows: DataFrame
    codebooks: np.ndarray


def distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between whole-number vectors, one row for each part."""
    largest = max(np.abs(parts).max(initial=0), np.abs(entries).max(initial=0))
    if parts.shape[1] * (2 * int(largest)) ** 2 >= EXACT:
        raise ValueError(f"Component {largest / SCALE} is too large for exact distances")
    a, b = parts.astype(np.float64), entries.astype(np.float64)
    return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lowest index among equals, and its distance."""
    to = distances(parts, entries)
    best = to.argmin(1)
    return best, to[np.arange(len(parts)), best]


def reassign(parts: np.ndarray, code: np.ndarray, distance: np.ndarray, entries: np.ndarray,
             moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entries after some of them moved, from the nearest ones before and their distances."""
    code, distance = code.copy(), distance.copy()
    active = moved[code]
    if active.any():
        code[active], distance[active] = nearest(parts[active], entries)
    fixed, changed = np.flatnonzero(~active), np.flatnonzero(moved)
    if len(fixed) and len(changed):
        best, to = nearest(parts[fixed], entries[changed])
        best = changed[best]
        better = (to < distance[fixed]) | (to == distance[fixed]) & (best < code[fixed])
        code[fixed[better]], distance[fixed[better]] = best[better], to[better]
    return code, distance


def first_codebooks(vectors: DataFrame, parts: int, entries: int, key: str, vector: str) -> np.ndarray:
    """The parts of the vectors with the smallest keys. Of equal keys, the smaller vector comes first."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            kept, x = whole(batch, vector)
            if len(kept):
                yield pa.RecordBatch.from_arrays([batch.column(key).take(pa.array(kept)), lists(x)], names=["key", "x"])

    schema = StructType().add("key", vectors.schema[key].dataType).add("x", ArrayType(LongType()))
    rows = (vectors.select(key, vector).where(F.col(key).isNotNull()).mapInArrow(usable, schema)
            .orderBy("key", "x").limit(entries).collect())
    if not rows:
        return np.zeros((parts, 0, 0), np.int64)
    x = np.array([r.x for r in rows], np.int64)
    if x.shape[1] % parts:
        raise ValueError(f"{x.shape[1]} components can't be cut into {parts} equal parts")
    return x.reshape(len(rows), parts, -1).transpose(1, 0, 2)


def _improved(coded: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its parts, rounded down; entries without parts stay.

    A task adds up its own parts, so one row for each entry leaves it, whatever it has read.
    """
    n_parts, n_entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((n_parts * n_entries, width), np.int64), np.zeros(n_parts * n_entries, np.int64)
        for batch in blocks(batches):
            entry = (matrix(batch.column("code")) + np.arange(n_parts) * n_entries).ravel()
            order = np.argsort(entry, kind="stable")
            used, at = np.unique(entry[order], return_index=True)
            sums[used] += np.add.reduceat(matrix(batch.column("x")).reshape(-1, width)[order], at, axis=0)
            counts += np.bincount(entry, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), lists(sums[used])],
                                         names=["entry", "n", "sums"])

    totals = (coded.select("x", "code").mapInArrow(add, "entry bigint, n bigint, sums array<bigint>").groupBy("entry")
              .agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")).collect())
    out = codebooks.reshape(-1, width).copy()
    for row in totals:
        out[row.entry] = [total // row.n for total in row.sums]
    return out.reshape(codebooks.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id",
             vector: str = "embedding", keep: list[str] | None = None) -> Coded:
    """Encode every vector after ``rounds`` rounds of improving the codebooks.

    The result has the columns ``keep`` (all but the vector by default), then ``code`` and ``error``; a kept column with
    one of these names gives way. Codebooks start as the parts of the ``entries`` vectors with the smallest keys.
    """
    made = {"x", "code", "distances", "error"}
    kept = [c for c in (keep or vectors.columns) if c != vector and c.lower() not in made]
    state = StructType([vectors.schema[c] for c in kept])
    for name in ("x", "code", "distances"):
        state = state.add(name, ArrayType(LongType()))
    codebooks = first_codebooks(vectors, parts, entries, key, vector)

    def assign(batches: Iterator[pa.RecordBatch], old: np.ndarray | None, new: np.ndarray) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            if old is None:
                rows, x = whole(batch, vector)
                if not len(rows):
                    continue
                batch, found = batch.take(pa.array(rows)), []
                for k, entry in enumerate(new):
                    found.append(nearest(x.reshape(len(x), parts, -1)[:, k], entry))
            else:
                x, code, distance = (matrix(batch.column(c)) for c in ("x", "code", "distances"))
                found = [reassign(x.reshape(len(x), parts, -1)[:, k], code[:, k], distance[:, k], entry,
                                  (old[k] != entry).any(1)) for k, entry in enumerate(new)]
            columns = [lists(x), *(lists(np.stack(c, 1)) for c in zip(*found))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=state.names)

    if not codebooks.size:
        coded = vectors.sparkSession.createDataFrame([], state)
        rounds = 0
    else:
        needed = vectors.select(*dict.fromkeys([*kept, vector]))
        coded = saved(needed.mapInArrow(lambda b, new=codebooks: assign(b, None, new), state), "vector_codes")
    for _ in range(rounds):
        old, codebooks = codebooks, _improved(coded, codebooks)
        coded = saved(coded.mapInArrow(lambda b, old=old, new=codebooks: assign(b, old, new), state), "vector_codes")
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, d: total + d)
    return Coded(coded.select(*kept, "code", error.alias("error")), codebooks)


def with_group_total(rows: DataFrame, group: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the rows with an equal ``group``; nulls are one group.

    Only totals move if there are few groups. Else each group is split by salt, so that one which holds most rows
    doesn't land in one task.
    """
    totals = rows.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(name)).checkpoint()
    if totals.count() <= BROADCAST_GROUPS:
        return rows.join(F.broadcast(totals), F.col(group).eqNullSafe(F.col("_group"))).drop("_group")
    salted = rows.withColumn("_salt", F.pmod(F.monotonically_increasing_id(), F.lit(SALTS)))
    copies = totals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_salt") == F.col("_part"))
    return salted.join(copies, same).drop("_group", "_salt", "_part")
