"""Groups of near copies: every pair of texts whose five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. Texts with equal sets form a class, and only classes are compared:

1. Shingles get one order for all texts, rare ones first. Two similar sets share a shingle among the
   first fifth of each, so only those are sent on. How common a shingle is comes from a fixed-size table
   of hashed counts; it affects cost only, not the result.
2. Classes that share such a shingle form a group, named by its smallest member. Groups of one name are merged, so a
   family of near copies that shares hundreds of shingles is compared once or a few times, not once for each shingle.
3. Groups are cut into tiles of bounded size, and each pair of blocks is one tile. A first pass over the tiles holds
   hashed bitmaps only, whose width follows the size band of the set. A bit that only one side has proves a
   shingle that the other lacks, which bounds the overlap from above. Sets that could match no other are done;
   the others are joined to families of possible copies. The second pass cuts families into tiles, so that each set's
   shingles are sent once and not for each of its groups, and intersects them exactly. A tile reports links that join
   its parts together, at most one for each member, never all pairs.
4. Links are contracted to connected components by alternating star steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from loanlens.llm.text import Texts, mix, per_group, slices, windows
from loanlens.session import ensure_checkpoint_dir

WORDS = 5
#: Least similarity in hundredths.
LEAST = 80
COUNTERS = 1 << 18
#: Bits of the filter that picks the texts whose shingles are compared. A full one costs time, not results.
FILTER = 1 << 25
#: Bytes in one block of a tile.
BLOCK = 16 << 20


def shingle_sets(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles, and where each text's begin. Letters A-Z count as lower case. A text
    with fewer words has one shingle, its whole sequence; one without words has none."""
    texts = Texts(array).lower()
    starts, ends, first = texts.words()
    hashes, n_words = texts.hashes(starts, ends), np.diff(first)
    owner = np.repeat(np.arange(texts.n), n_words)
    at, keys = windows(hashes, first, WORDS)
    who, parts = [owner[at]], [keys]
    for size in range(1, WORDS):
        at, keys = windows(hashes, first, size)
        whole = n_words[owner[at]] == size
        who.append(owner[at][whole])
        parts.append(mix(keys[whole] + np.uint64(size)))
    who, keys = np.concatenate(who), np.concatenate(parts)
    order = np.lexsort((keys, who))
    who, keys = who[order], keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (who[1:] != who[:-1])
    return keys[new], np.searchsorted(who[new], np.arange(texts.n + 1))


def set_ids(keys: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One 64-bit id for each set, equal for equal sets."""
    sums = np.zeros(len(keys) + 1, np.uint64)
    np.cumsum(mix(keys ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def pack(keys: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough to tell the shingles of two texts apart, and a quarter less to send."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpack(data: pa.Buffer) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.reshape(-1).view("<u8")


def describe_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, _text, _set, n_shingles, _bits)`` for each text, and one row of hashed shingle counts for each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                keys, first = shingle_sets(part.column(text))
                counts += np.bincount((keys % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), part.column("_text"), pa.array(set_ids(keys, first)), pa.array(np.diff(first)),
                     pa.array(bitmaps(keys, first), pa.binary()), pa.nulls(part.num_rows, pa.binary())], names=names)
        if counts.any():
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, kind), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()),
                 pa.nulls(1, pa.binary()), pa.array([zlib.compress(counts.tobytes(), 1)])], names=names)

    names = [key, "_text", "_set", "n_shingles", "_bits", "_counts"]
    rows = docs.select(key, text, F.xxhash64(text).alias("_text"))
    schema = (StructType().add(key, rows.schema[key].dataType).add("_text", "long").add("_set", "long")
              .add("n_shingles", "long").add("_bits", "binary").add("_counts", "binary"))
    kind = to_arrow_type(schema[key].dataType)
    return rows.mapInArrow(run, schema)


def total_counts(described: DataFrame) -> np.ndarray:
    """The sum of the tasks' counts, added up in a few tasks first."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for x in batch.column("_counts"):
                total += np.frombuffer(zlib.decompress(x.as_py()), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["_counts"])

    rows = described.where("_counts is not null").select("_counts")
    total = np.zeros(COUNTERS, np.int64)
    for row in rows.coalesce(8).mapInArrow(add, "_counts binary").toLocalIterator():
        total += np.frombuffer(row["_counts"], np.int64)
    return total


def groups(docs: DataFrame, text: str, counts: np.ndarray) -> DataFrame:
    """``(group, set)``: the groups whose pairs must be compared."""
    usual = max(1.0, counts.sum() / COUNTERS)
    levels = docs.sparkSession.sparkContext.broadcast(
        np.clip(np.log2(np.maximum(counts, 1) / usual), 0, 7).astype(np.uint64))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                keys, first = shingle_sets(part.column(text))
                ids, n = set_ids(keys, first), np.diff(first)
                owner = np.repeat(np.arange(len(n)), n)
                # 48 bits tell shingles apart well enough here: sets are compared by full hashes later.
                ranked = levels.value[(keys % np.uint64(COUNTERS)).astype(np.int64)] << np.uint64(45) | keys >> np.uint64(19)
                order = np.lexsort((ranked, owner))
                place = np.arange(len(keys)) - np.repeat(first[:-1], n)
                sent = place <= (n - (LEAST * n + 99) // 100)[owner]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[owner[sent]]), pa.array(ranked[order][sent].view(np.int64))], names=["set", "shingle"])

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorted rows of one shingle follow each other: name them by the first set. Only the last row is carried on."""
        last, name = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            shingle, ids = (batch.column(c).to_numpy() for c in ("shingle", "set"))
            begins = np.ones(len(ids), bool)
            begins[1:] = shingle[1:] != shingle[:-1]
            begins[0] = shingle[0] != last
            names = np.concatenate([[name or 0], ids[begins]])[np.cumsum(begins)]
            other = ids != names
            pairs = np.unique(np.stack([names[other], ids[other]]), axis=1)
            last, name = shingle[-1], names[-1]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["group", "set"])

    members = (docs.select(text).mapInArrow(prefixes, "set long, shingle long")
               .repartition("shingle").sortWithinPartitions("shingle", "set")
               .mapInArrow(runs, "group long, set long").distinct())
    return members.union(members.select("group", F.col("group").alias("set"))).distinct()


def bitmap_width(n: np.ndarray) -> np.ndarray:
    """Bits of the bitmap of a set of ``n`` shingles: the power of two from ``2 * n`` on. Sets that can be similar
    have equal widths or one twice the other's."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(2 * n, 1)))).astype(np.int64)


def bitmaps(keys: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A bitmap of each set, as 64-bit words."""
    n = np.diff(first)
    width = bitmap_width(n)
    start = np.concatenate([[0], np.cumsum(width)])
    out = np.zeros(start[-1], bool)
    out[np.repeat(start[:-1], n) + (keys & np.repeat(width - 1, n).astype(np.uint64)).astype(np.int64)] = True
    packed = np.packbits(out, bitorder="little").tobytes()
    return [packed[a:b] for a, b in zip(start[:-1] // 8, start[1:] // 8)]


def possible_partners(sizes: np.ndarray, maps: list[np.ndarray], block: np.ndarray) -> np.ndarray:
    """The family, numbered from 1, of each set of a tile: sets that are joined by pairs which their bitmaps don't rule out.
    A set without such a pair has 0."""
    order = np.argsort(sizes, kind="stable")
    sizes, block = sizes[order], block[order]
    across = len(np.unique(block)) > 1
    width = np.array([len(maps[i]) for i in order])
    bands = {w: (int(np.searchsorted(width, w)), np.stack([maps[i] for i in order[width == w]])) for w in np.unique(width)}
    family = np.zeros(len(order), np.int64)
    for i, size in enumerate(sizes):
        low, mine = int(np.searchsorted(sizes, (LEAST * size + 99) // 100)), maps[order[i]]
        while low < i:  # one band at a time, with the own bitmap folded to its width
            at, rows = bands[width[low]]
            near = np.arange(low, min(i, at + len(rows)))
            own = np.bitwise_or.reduce(mine.reshape(-1, width[low]), axis=0)
            other = rows[near - at]
            most = np.minimum(size - np.bitwise_count(own & ~other).sum(axis=1, dtype=np.int64),
                              sizes[near] - np.bitwise_count(other & ~own).sum(axis=1, dtype=np.int64))
            found = near[(100 * most >= LEAST * (size + sizes[near] - most)) & ((block[near] != block[i]) | (not across))]
            if len(found):
                joined = np.unique(np.append(family[found], family[i]))
                family[found] = family[i] = name = joined[-1] or i + 1
                for other in joined[joined > 0][:-1]:
                    family[family == other] = name
            low = near[-1] + 1
    out = np.zeros(len(order), np.int64)
    out[order] = family
    return out


def tile_links(sets: list[np.ndarray], block: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what is similar in a tile, by position. With two blocks only pairs across them count."""
    order = np.argsort([len(x) for x in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    block = block[order]
    across = len(np.unique(block)) > 1
    part = np.arange(len(order))
    links: list[tuple[int, int]] = []
    for i, size in enumerate(sizes):
        near, own, step = np.arange(int(np.searchsorted(sizes, (LEAST * size + 99) // 100)), i)[::-1], sets[order[i]], 4
        near = near[(part[near] != part[i]) & ((block[near] != block[i]) | (not across))]
        while len(near):
            now, near, step = near[:step], near[step:], min(256, 4 * step)
            theirs = np.concatenate([sets[order[j]] for j in now])
            same = per_group(own[np.minimum(np.searchsorted(own, theirs), size - 1)] == theirs, np.concatenate([[0], np.cumsum(sizes[now])]))
            for j in now[100 * same >= LEAST * (size + sizes[now] - same)]:
                if part[j] != part[i]:
                    links.append((int(order[i]), int(order[j])))
                    part[part == part[j]] = part[i]
            near = near[part[near] != part[i]]
    return links


def tiles(members: DataFrame, size: str) -> DataFrame:
    """Deal the members of each group into blocks of about ``BLOCK`` bytes, and every pair of blocks into a tile
    ``(group, i, j)``; ``k`` is the row's own block."""
    blocks = members.groupBy("group").agg(F.ceil(F.sum(F.expr(size)) / BLOCK).cast("int").alias("blocks"), F.count("*").alias("_n"))
    return (members.join(blocks.where("_n > 1").drop("_n"), "group")
            .withColumn("k", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("k", "j")).withColumn("j", F.greatest("k", "j")).drop("blocks"))


def hash_filter(rows: DataFrame, column: str) -> np.ndarray:
    """A bitmap of the column's hashes, of fixed size however many there are."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER, bool)
        for batch in batches:
            bits[batch.column(column).to_numpy() & (FILTER - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(bits).tobytes()])], names=["bits"])

    total = np.zeros(FILTER // 8, np.uint8)
    for row in rows.select(column).coalesce(4).mapInArrow(mark, "bits binary").toLocalIterator():
        total |= np.frombuffer(row["bits"], np.uint8)
    return total


def similar_sets(docs: DataFrame, described: DataFrame, members: DataFrame, text: str) -> DataFrame:
    """``(a, b)``: enough links between sets to connect all that are similar."""
    known = described.where("n_shingles > 0").select(F.col("_set").alias("set"), "_text", "n_shingles", "_bits").dropDuplicates(["set"])

    def screen(tile: pa.Table) -> pa.Table:
        maps = [np.frombuffer(x.as_buffer(), np.uint64) for x in tile.column("_bits")]
        family = possible_partners(tile.column("n_shingles").to_numpy(), maps, tile.column("k").to_numpy())
        ids = tile.column("set").to_numpy()[family > 0]
        _, first, which = np.unique(family[family > 0], return_index=True, return_inverse=True)
        return pa.table({"a": ids, "b": ids[first][which]})

    def compare(tile: pa.Table) -> pa.Table:
        ids = tile.column("set").to_numpy()
        links = tile_links([unpack(x.as_buffer()) for x in tile.column("shingles")], tile.column("k").to_numpy())
        a, b = np.array(links, np.int64).reshape(-1, 2).T
        return pa.table({"a": ids[a], "b": ids[b]})

    def arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column("_text").to_numpy() & (FILTER - 1)
            for part in slices(batch.filter(pa.array(picked.value[at >> 3] >> (7 - (at & 7)) & 1 == 1)), text):
                keys, first = shingle_sets(part.column(text))
                yield pa.RecordBatch.from_arrays([part.column("_text"), pa.array(
                    [pack(keys[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary())], names=["_text", "shingles"])

    families = components(tiles(members.join(known, "set"), "n_shingles / 3").groupBy("group", "i", "j").applyInArrow(screen, "a long, b long"))
    left = (known.drop("_bits").join(families.withColumnsRenamed({"node": "set", "root": "group"}), "set")
            .select("group", "set", "_text", "n_shingles").checkpoint())
    picked = docs.sparkSession.sparkContext.broadcast(hash_filter(left, "_text"))
    sets = (docs.select(F.xxhash64(text).alias("_text"), text).mapInArrow(arrays, "_text long, shingles binary")
            .dropDuplicates(["_text"]))
    return (tiles(left, "8 * n_shingles").join(sets, "_text").select("group", "i", "j", "k", "set", "shingles")
            .groupBy("group", "i", "j").applyInArrow(compare, "a long, b long").distinct())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links: the smallest node that it is connected with.

    Large and small star steps in turn move links towards smaller nodes until all point at
    their root. Each step is one grouped minimum and one join, saved to the shared folder.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))

    edges, before = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint(), None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        large = both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        edges = (small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
        before = state


def link_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, n_shingles, component_id)`` for each row.

    ``component_id`` is the smallest key that the row is linked with, directly or through
    others, itself included. Null, empty and blank texts have no shingles and no links. Rows with
    null keys link others but never name a component; alone, theirs is null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    described = describe_sets(docs, key, text).checkpoint()
    members = groups(docs, text, total_counts(described)).checkpoint()
    roots = components(similar_sets(docs, described, members, text))
    rows = described.where("n_shingles is not null")
    full = rows.where("n_shingles > 0").join(roots, F.col("_set") == F.col("node"), "left") \
        .select(key, "n_shingles", F.coalesce("root", "_set").alias("_root"))
    names = full.groupBy("_root").agg(F.min(key).alias("component_id"))
    return (full.join(names, "_root").select(key, "n_shingles", "component_id")
            .union(rows.where("n_shingles = 0").select(key, "n_shingles", F.col(key))))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near copies of another: of each group the smallest key stays.
    Rows without words or without a key all stay."""
    linked = link_near_copies(docs, key, text)
    copies = linked.where(F.col(key) != F.col("component_id")).select(key)
    return docs.join(copies, key, "left_anti")
