"""Documents packed into as few fixed-length token sequences as possible.

How many pieces there are of each length says all that matters for packing, so the plan is made from that histogram,
whose size depends on the sequence length alone. Large pieces are packed by linear grouping: sorted by length and cut
into groups of equal number, each rounded up to its group's largest. Which combinations of these few sizes fill
sequences best is a linear programme over configurations, solved by adding the most valuable configuration at a time
(a knapsack) until none helps. The actual pieces take the places of the rounded ones. What a plan in whole sequences
leaves over, and all small pieces, go where they fit best, the longest first.

The plan is a table of runs: "pieces 1,000 to 4,999 of length 700 go into sequences 20,000 onwards, two in each, from
offset 800". A task numbers its pieces of each length while it encodes them, so tasks need only know how many pieces
of a length come before theirs.
"""

from __future__ import annotations

import functools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from loanlens.llm.text import SPACE, Texts, slices
from loanlens.llm.vectors import saved

#: A piece is large if fewer than this many of its length fit into one sequence. What is best depends on the lengths,
#: so each is tried.
LARGE = (2, 3, 4)
#: Groups of equal number that the large pieces are cut into.
GROUPS = 64
#: Bytes, roughly, of words whose ids a worker keeps.
CACHE_BYTES = 160 << 20
#: Texts of these characters alone fall apart into words that can be encoded one by one: white space, signs that are
#: no letters, and letters that stay the same next to any other.
PLAIN = re.compile("[\t-\r -~¡-©«-´¶-¹»-įı-ſ‐-‧]*")
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), 0xC3, 0xC4, 0xC5]] = True
#: A character that plain texts lack, and that the vocabulary has a token for: it keeps words apart.
BORDER = " \0 "
#: Words that the library is given at once; it slows down with longer texts.
AT_ONCE = 64
#: Bytes of text that are taken apart at once.
TEXT_BYTES = 1 << 20


def words_of(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words of plain texts, and the first word of each text.

    A word ends at white space, and between a letter and any sign but an apostrophe: no token of the vocabulary
    crosses these places.
    """
    data, n = texts.data, len(texts.data)
    inside, letter, apostrophe = ~SPACE[data], LETTER[data], data == 39
    # Two bytes make a letter after one of three; two such pairs are signs instead.
    pairs = np.flatnonzero((data >= 0xC3) & (data <= 0xC5))
    signs = (data[pairs] == 0xC3) & np.isin(data[np.minimum(pairs + 1, n - 1)], (0x97, 0xB7))
    letter[pairs[~signs] + 1], letter[pairs[signs]] = True, False
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | (letter[1:] != letter[:-1]) & ~apostrophe[1:] & ~apostrophe[:-1]
    cuts = texts.ends[:-1][np.diff(texts.ends) > 0]
    starts[cuts] = inside[cuts]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | starts[1:]
    ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, texts.ends)


class Encoder:
    """Token ids of texts, exactly as the ``tokenizers`` library gives them without special tokens of its own.

    The vocabulary's split rule drops white space and never joins letters with signs, so each distinct word of an
    ordinary Latin text is given to the library once and looked up afterwards. Other texts go to the library whole.
    """

    def __init__(self, file: str):
        self.library = Tokenizer.from_str(file)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.border = self.ids(BORDER)
        self.known: dict[int, bytes] = {}
        self.older: dict[int, bytes] = {}
        self.size = 0

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    def learn(self, keys: list[int], words: list[str]) -> None:
        """Encode new words, many at a time with borders between them."""
        for at in range(0, len(words), AT_ONCE):
            some = words[at:at + AT_ONCE]
            ids = self.ids(BORDER.join([*some, ""]))
            cuts = np.flatnonzero(ids == self.border[0])
            packed, ends = ids.tobytes(), (4 * cuts).tolist()
            self.known.update(zip(keys[at:at + AT_ONCE], map(packed.__getitem__, map(slice, [0, *(4 * cuts + 4).tolist()], ends))))
            self.size += len(packed) + 150 * len(some)

    def lookup(self, texts: Texts) -> list[bytes]:
        """Packed ids of plain texts."""
        starts, ends, first = words_of(texts.lower())
        distinct, at, word = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
        if self.size > CACHE_BYTES // 2:
            self.older, self.known, self.size = self.known, {}, 0
        known, older, keys, new = self.known, self.older, distinct.tolist(), []
        for k, key in enumerate(keys):
            if key not in known:
                if key in older:
                    known[key] = older[key]
                    self.size += 150 + len(older[key])
                else:
                    new.append(k)
        data = texts.data.tobytes()
        spans = zip(starts[at[new]].tolist(), ends[at[new]].tolist())
        self.learn([keys[k] for k in new], [data[a:b].decode() for a, b in spans])
        found = [known[key] for key in keys]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        table, offsets = np.frombuffer(b"".join(found), np.uint32), np.cumsum(sizes) - sizes
        # The ids of all words in a row, then cut into texts.
        each = sizes[word]
        before = np.concatenate([[0], np.cumsum(each)])
        ids = table[np.arange(before[-1]) + np.repeat(offsets[word] - before[:-1], each)].tobytes()
        cuts = (4 * before[first]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text: little-endian, 32 bits each."""
        plain = [bool(PLAIN.fullmatch(x)) and not any(s in x for s in self.special) for x in texts]
        looked_up = iter(self.lookup(Texts(pa.array([x for x, ok in zip(texts, plain) if ok], pa.string()))))
        return [next(looked_up) if ok else self.ids(x).tobytes() for x, ok in zip(texts, plain)]


@functools.lru_cache(1)
def _encoder(file: str) -> Encoder:
    """One encoder for the tasks that a worker runs one after the other; what it remembers is bounded."""
    return Encoder(file)


@dataclass
class Bins:
    """Sequences with equal content: how many, the room left in each, and their pieces as (length, first of that
    length, pieces in each)."""

    count: int
    room: int
    pieces: list[tuple[int, int, int]] = field(default_factory=list)

    def split(self, count: int) -> tuple[Bins, Bins]:
        """The first ``count`` of them and the others, each with its own pieces."""
        others = [(length, first + count * each, each) for length, first, each in self.pieces]
        return Bins(count, self.room, list(self.pieces)), Bins(self.count - count, self.room, others)


def configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which combination of ``sizes``, so that ``demand`` pieces of each fit into the fewest sequences.

    The optimum of the linear programme by column generation: the prices of the sizes follow from the combinations in
    use, and a knapsack finds the combination worth most at these prices.
    """
    k, size = len(sizes), np.array(sizes)
    columns = np.diag(capacity // size).astype(float)
    inverse = np.diag(1 / np.diag(columns))
    amounts = inverse @ demand
    # Room left of each room after a piece of each size; the last place stands for "doesn't fit".
    rest = np.arange(capacity + 1)[:, None] - size
    rest[rest < 0] = capacity + 1
    for _ in range(50 * k):
        price = inverse.sum(0)
        best, chosen = np.zeros(capacity + 2), []
        best[-1] = -np.inf
        for _ in range(capacity // int(size.min())):
            value = best[rest] + price
            at = value.argmax(1)
            value = value[np.arange(capacity + 1), at]
            chosen.append(np.where(value > best[:-1] + 1e-12, at, -1))
            if (chosen[-1] < 0).all():
                break
            best[:-1] = np.maximum(best[:-1], value)
        if best[capacity] <= 1 + 1e-9:
            break
        new, room = np.zeros(k), capacity
        for level in reversed(chosen):
            if level[room] >= 0:
                new[level[room]] += 1
                room -= size[level[room]]
        change = inverse @ new
        usable = np.flatnonzero(change > 1e-9)
        out = usable[(amounts[usable] / change[usable]).argmin()]
        step = amounts[out] / change[out]
        amounts -= step * change
        amounts[out] = step
        columns[:, out] = new
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return [(columns[:, j].astype(int), max(0.0, amounts[j])) for j in range(k)]


def groups(counts: np.ndarray, above: int, number: int) -> list[list[list[int]]]:
    """The pieces longer than ``above``, from the longest down, in groups of equal number: lists of [length, pieces]."""
    lengths = [n for n in range(len(counts) - 1, above, -1) if counts[n]]
    share, out, full = max(1.0, sum(int(counts[n]) for n in lengths) / number), [], 0.0
    for n in lengths:
        left = int(counts[n])
        while left:
            if not out or full >= share:
                out.append([])
                full = 0.0
            take = min(left, max(1, int(np.ceil(share - full))))
            out[-1].append([n, take])
            full += take
            left -= take
    return out


def pack_large(counts: np.ndarray, used: np.ndarray, above: int, number: int) -> list[Bins]:
    """Sequences of the pieces longer than ``above``, by linear grouping. ``used`` counts the pieces placed, by
    length."""
    capacity, out = len(counts) - 1, []
    pools = groups(counts, above, number)
    if not pools:
        return out
    sizes = [pool[0][0] for pool in pools]
    demand = np.array([sum(n for _, n in pool) for pool in pools], float)
    for pattern, amount in configurations(sizes, demand, capacity):
        bins = int(amount + 1e-6)
        bins = min([bins, *(sum(n for _, n in pools[g]) // pattern[g] for g in np.flatnonzero(pattern))])
        if not bins or not pattern.any():
            continue
        # Each place of the pattern takes its pieces in order of length; sequences whose places all have equal lengths
        # are one entry.
        places = []
        for g in np.repeat(np.arange(len(pattern)), pattern):
            place, left = [], bins
            while left:
                length, have = pools[g][0]
                take = min(left, have)
                place.append((length, take))
                left -= take
                pools[g][0][1] -= take
                if take == have:
                    pools[g].pop(0)
            places.append(place)
        # The longest pieces of one place meet the shortest of the next.
        places = [place[::-1] if k % 2 else place for k, place in enumerate(places)]
        cuts = sorted({0}.union(*(np.cumsum([n for _, n in place]).tolist() for place in places)))
        for low, high in zip(cuts, cuts[1:]):
            new = Bins(high - low, capacity)
            for place in places:
                length = place[int(np.searchsorted(np.cumsum([n for _, n in place]), low, "right"))][0]
                new.pieces.append((length, int(used[length]), 1))
                new.room -= length
                used[length] += new.count
            out.append(new)
    return out


def best_fit(counts: np.ndarray, used: np.ndarray, bins: list[Bins]) -> list[Bins]:
    """Put all pieces that are left into the sequences with the least room that still takes them, longest first."""
    capacity = len(counts) - 1
    by_room: list[list[Bins]] = [[] for _ in range(capacity + 1)]
    for b in bins:
        by_room[b.room].append(b)
    open_rooms = np.array([bool(x) for x in by_room])
    for length in range(capacity, 0, -1):
        while left := int(counts[length] - used[length]):
            room = length + int(open_rooms[length:].argmax())
            if not open_rooms[room]:
                room = capacity
                by_room[room].append(Bins(-(-left // (capacity // length)), capacity))
            taken = by_room[room].pop()
            each = room // length
            for put in (each, left % each):
                some, taken = taken.split(min(taken.count, left // put if put else 0))
                if some.count:
                    some.pieces.append((length, int(used[length]), put))
                    some.room -= put * length
                    used[length] += some.count * put
                    left -= some.count * put
                    by_room[some.room].append(some)
                    open_rooms[some.room] = True
            if taken.count:
                by_room[room].append(taken)
            open_rooms[room] = bool(by_room[room])
    return [b for room in by_room for b in room]


def plan(counts: np.ndarray, large: tuple[int, ...] = LARGE, number: int = GROUPS) -> np.ndarray:
    """Where the pieces of each length go, for ``counts[n]`` pieces of length n and sequences as long as the last one.

    Rows are runs: length, number of the first piece, sequence of the first, pieces in each sequence, offset of the
    first in its sequence.
    """
    plans = []
    for fits in large:
        used = np.zeros(len(counts), np.int64)
        plans.append(best_fit(counts, used, pack_large(counts, used, (len(counts) - 1) // fits, number)))
    bins = min(plans, key=lambda bins: sum(b.count for b in bins))
    out, sequence = [], 0
    for b in bins:
        offset = 0
        for length, first, each in b.pieces:
            out.append((length, first, sequence, each, offset))
            offset += each * length
        sequence += b.count
    return np.array(sorted(out), np.int64).reshape(-1, 5)


def encode_pieces(docs: DataFrame, tokenizer: str, capacity: int, end: int, text: str, keep: list[str]) -> DataFrame:
    """Token ids of each text and the ``end`` token after it, cut into pieces of at most ``capacity``.

    ``task`` and ``nth`` number the pieces of each length: the task that made a piece, and how many of its length that
    task had made before.
    """
    with open(tokenizer) as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())
    new = StructType.fromDDL("piece int, start bigint, length bigint, ids binary, ids_crc32 bigint, task int, nth bigint")
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    last = np.array([end], "<u4").tobytes()
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, made, task = _encoder(file.value), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, text, TEXT_BYTES):
                rows, out = [], []
                for row, ids in enumerate(encoder.encode([x or "" for x in part.column(text).to_pylist()])):
                    ids += last
                    for at in range(0, len(ids), 4 * capacity):
                        some = ids[at:at + 4 * capacity]
                        length = len(some) // 4
                        rows.append(row)
                        out.append((at // (4 * capacity), at // 4, length, some, zlib.crc32(some), task, made[length]))
                        made[length] += 1
                old = [part.column(c).take(pa.array(rows)) for c in keep]
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([*old, *columns], names=schema.names)

    return docs.select(*dict.fromkeys([*keep, text])).mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, text: str = "text",
         keep: list[str] | None = None) -> DataFrame:
    """Encode all texts and deal them into sequences of at most ``capacity`` tokens.

    One row for each piece: the columns ``keep`` (all but the text by default; one with a new column's name gives
    way), ``piece`` (from 0), ``start`` (tokens of its document before it), ``length``, ``ids`` (little-endian, 32
    bits each), ``ids_crc32``, ``sequence_id`` and ``offset``. Only texts longer than a sequence are cut. A null text
    is an empty one and gives the ``end`` token alone. Equal texts and repeated keys are packed like any others.
    """
    made = {"piece", "start", "length", "ids", "ids_crc32", "task", "nth", "sequence_id", "offset", "before"}
    kept = [c for c in (keep or docs.columns) if c != text and c.lower() not in made]
    pieces = saved(encode_pieces(docs, tokenizer, capacity, end, text, kept), "packed_pieces")
    by_task = pieces.groupBy("length", "task").count().checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect():
        counts[row.length] = row.n
    runs = plan(counts)
    keys = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        n, k = length.to_numpy(), number.to_numpy()
        _, first, sequence, each, offset = runs[np.searchsorted(keys, n << 48 | k, "right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (k - first) // each, "offset": offset + (k - first) % each * n})

    before = F.sum("count").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["length", "task"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*kept, "piece", "start", "length", "ids", "ids_crc32", "place.sequence_id", "place.offset")
