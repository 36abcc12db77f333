"""Find documents that contain benchmark items, word for word or paraphrased.

Documents are read in overlapping passages of words, weighted by TF-IDF: document frequencies come from
the whole corpus. Items are cut into passages no longer than those, since a short
passage is never close to a long item as a whole. Two searches compare them.

* By words: the cosine of the weighted words. A short item among other words has a small cosine, so a passage is a candidate
  too if it holds enough of the item's own weight: of a word-for-word copy, one passage always holds half.
* By meaning: a randomised singular value decomposition of all passages, worked out where the documents are, gives a latent
  space with far fewer dimensions than there are passages. Words that occur among the same others lie close in it, and so do
  passages that say the same in other words.

Candidates are then checked in the text: the longest common subsequence of words with the
item, and how much of the item's answer, its last sentence, is there. For candidates by meaning, words that are close in the
latent space count as common. The item's numbers must be there as well: exercises that differ in nothing else are different ones.
"""

from __future__ import annotations

import dataclasses
import functools
import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import Texts, slices

PASSAGE, STRIDE = 32, 16
#: Passages of items, and passages of documents, compared at once.
GROUP, TOGETHER = 256, 512
#: Least cosine of a candidate or least share of an item's weight in it, and least shares of an item's words and of its answer's words found in order.
COSINE, COMMON, ANSWER = 0.3, 0.6, 0.5
#: Least cosine of passages and of words in the latent space, and the least share of an item's words that a paraphrase keeps.
MEANING, ALIKE, KEPT = 0.3, 0.7, 0.25
#: Slots in which words are counted, and the most frequent ones that have a place in the latent space.
SLOTS, KNOWN = 1 << 18, 1 << 14
#: Dimensions of the latent space, and those of the random sketch that it is found from.
RANK, SKETCH = 64, 80
#: Numbers that one task adds up at a time.
PAGE = 1 << 12
#: Bytes of the items searched for in one pass over the documents, about; more are taken in blocks.
BLOCK_BYTES = 1 << 19


ASCII_WORD = np.zeros(256, bool)
ASCII_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: Scripts written without spaces: Thai, Lao, Burmese, Khmer, Tai, kana, bopomofo and Chinese characters.
UNSPACED = ((0xE00, 0xEFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x3005, 0x3007), (0x3040, 0x312F),
            (0x31A0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF), (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F),
            (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))
BREAK, SPACED, OWN = 0, 1, 2
#: The end of a sentence, but not the point in a number.
SENTENCE_END = re.compile(r"[!?\n。！？｡।؟]+|\.(?!\d)")


@functools.cache
def character_kinds() -> np.ndarray:
    """For every code point whether it breaks words, belongs to one, or stands in a script without spaces."""
    kinds = np.zeros(0x110000, np.uint8)
    kinds[:0x40000] = [SPACED if unicodedata.category(chr(c))[0] in "LMN" else BREAK for c in range(0x40000)]
    for first, last in UNSPACED:
        kinds[first:last + 1][kinds[first:last + 1] == SPACED] = OWN
    return kinds


def word_spans(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the position of each text's first. Words are runs of letters, marks and digits; in
    scripts without spaces, every two characters in a row are one, and so is a character that stands alone."""
    data, inside = texts.data, ASCII_WORD[texts.data]
    lead = np.flatnonzero(data >= 0xC0)
    if not len(lead):
        return texts.spans(inside)
    size = 2 + (data[lead] >= 0xE0) + (data[lead] >= 0xF0)
    code = data[lead].astype(np.int32) & (0x7F >> size)
    for k in (1, 2, 3):
        more = np.flatnonzero(size > k)
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    kinds = character_kinds()[code]
    inside[data >= 0x80] = np.repeat(kinds == SPACED, size)
    starts, ends, first = texts.spans(inside)
    own = np.flatnonzero(kinds == OWN)
    if not len(own):
        return starts, ends, first
    start, end = lead[own], lead[own] + size[own]
    joined = np.append((end[:-1] == start[1:]) & ~np.isin(start[1:], texts.ends), False)
    end[:-1] = np.where(joined[:-1], end[1:], end[:-1])
    kept = joined | ~np.insert(joined[:-1], 0, False)
    starts, ends = np.append(starts, start[kept]), np.append(ends, end[kept])
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], np.searchsorted(starts[order], texts.ends)


def words(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words in lower case, and where each text's begin."""
    texts = Texts(pc.utf8_lower(array))
    starts, ends, first = word_spans(texts)
    return texts.hashes(starts, ends), first


def numbers(text: str) -> np.ndarray:
    """Hashes of the words that have a digit."""
    texts = Texts(pc.utf8_lower(pa.array([text])))
    starts, ends, _ = word_spans(texts)
    digits = np.concatenate([[0], np.cumsum((texts.data >= 48) & (texts.data < 58))])
    return texts.hashes(starts, ends)[digits[ends] > digits[starts]]


def common_words(item: np.ndarray, text: np.ndarray, alike: np.ndarray | None = None) -> int:
    """Length of the longest common subsequence. Bit ``i`` of the state is clear where a longest
    subsequence first reaches word ``i`` of the item, so a whole row of the usual table takes one addition.
    ``alike`` (words of the text, words of the item) marks different words that count as common too."""
    if alike is None:
        places: dict[int, int] = {}
        for i, w in enumerate(item.tolist()):
            places[w] = places.get(w, 0) | 1 << i
        hits = [places[w] for w in text.tolist() if w in places]
    else:
        hits = [int.from_bytes(row.tobytes(), "little") for row in np.packbits(alike | (text[:, None] == item), axis=1, bitorder="little")]
    full = state = (1 << len(item)) - 1
    for places_of_word in hits:
        if hit := state & places_of_word:
            state = (state + hit | state - hit) & full
    return len(item) - state.bit_count()


@dataclasses.dataclass
class Blocks:
    """Words of many texts in blocks of ``STRIDE``; a passage is two blocks in a row, or a short text's only one."""
    #: Positions of each block's words, and the number of words where it has fewer. The last block is empty.
    at: np.ndarray
    #: Text and two blocks of each passage, and the positions of its first word and behind its last.
    owner: np.ndarray
    block: np.ndarray
    following: np.ndarray
    start: np.ndarray
    end: np.ndarray

    @staticmethod
    def of(first: np.ndarray) -> Blocks:
        n = -(-np.diff(first) // STRIDE)
        text, head = np.repeat(np.arange(len(n)), n), np.cumsum(n) - n
        start = first[text] + STRIDE * (np.arange(len(text)) - head[text])
        at = start[:, None] + np.arange(STRIDE)
        at[at >= first[text + 1][:, None]] = first[-1]
        more = np.append(text[1:] == text[:-1], False)[:len(text)]
        block = np.flatnonzero(more | (n[text] == 1))
        return Blocks(np.vstack([at, np.full((1, STRIDE), first[-1])]), text[block], block, np.where(more[block], block + 1, len(text)),
                      start[block], np.minimum(start[block] + PASSAGE, first[text[block] + 1]))

    def lengths(self, weights: np.ndarray) -> np.ndarray:
        """The length of each passage as a vector, from the weight of every word."""
        total = np.concatenate([[0], np.cumsum(weights ** 2)])
        return np.sqrt(np.maximum(total[self.end] - total[self.start], 1e-12))

    def sums(self, table: np.ndarray, rows: np.ndarray, some: np.ndarray) -> np.ndarray:
        """The table's rows added up over the words of some passages. ``rows`` has each word's row and, last, that of no word."""
        both = np.union1d(self.block[some], self.following[some])
        at = rows[self.at[both]]
        out = table[at[:, 0]]
        for k in range(1, STRIDE):
            out += table[at[:, k]]
        return out[np.searchsorted(both, self.block[some])] + out[np.searchsorted(both, self.following[some])]


@dataclasses.dataclass
class Corpus:
    """What all passages say about words: how much each one weighs, and where the frequent ones lie in the latent space."""
    #: Weight of each slot, and its row in the tables below, whose last row is empty and serves all words without a place.
    weights: np.ndarray
    rows: np.ndarray
    #: What a word adds to a passage's latent vector, and the word's own direction.
    parts: np.ndarray
    words: np.ndarray

    def latent(self, slots: np.ndarray, blocks: Blocks) -> np.ndarray:
        """The latent vector of each passage, divided by the length that the passage has with all its words: how much of it the
        space knows counts too."""
        rows, out = np.append(self.rows[slots], len(self.parts) - 1), np.empty((len(blocks.start), self.parts.shape[1]), np.float32)
        for k in range(0, len(out), TOGETHER):
            out[k:k + TOGETHER] = blocks.sums(self.parts, rows, np.arange(k, min(k + TOGETHER, len(out))))
        return out / np.maximum(np.linalg.norm(out, axis=1), blocks.lengths(self.weights[slots]).astype(np.float32))[:, None]

    def alike(self, text: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Which words of a text are close to which of an item's."""
        return self.words[self.rows[slot(text)]] @ self.words[self.rows[slot(item)]].T >= ALIKE


@dataclasses.dataclass
class Group:
    """Up to ``GROUP`` passages of items."""
    #: Row of ``table`` for each word of the vocabulary and, last, for all others: the last row, which is empty.
    rows: np.ndarray
    #: What a word adds to the product with each passage, and the passages' lengths and items.
    table: np.ndarray
    norm: np.ndarray
    owner: np.ndarray


@dataclasses.dataclass
class Index:
    """The items of one block: their words, and their passages by words and by meaning."""
    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray]
    numbers: list[np.ndarray]
    vocabulary: np.ndarray
    #: Weights of the vocabulary's words and, last, of all others.
    weights: np.ndarray
    groups: list[Group]
    corpus: Corpus
    latent: np.ndarray
    owner: np.ndarray

    def by_words(self, at: np.ndarray, blocks: Blocks) -> Iterator[tuple[int, int, float]]:
        """``(passage, item, cosine)`` of the passages near one of an item's; ``at`` has the place of each word in the vocabulary."""
        weights = self.weights[at]
        norm = blocks.lengths(weights)
        for group in self.groups:
            rows, none = group.rows[at], len(group.table) - 1
            held = blocks.lengths(np.where(rows < none, weights, 0))
            likely = np.flatnonzero(held >= COSINE * np.minimum(norm, group.norm.min()))
            rows = np.append(rows, none)
            for k in range(0, len(likely), TOGETHER):
                some = likely[k:k + TOGETHER]
                product = blocks.sums(group.table, rows, some)
                for p, i in zip(*np.nonzero(product >= COSINE * np.minimum(norm[some, None], group.norm))):
                    yield int(some[p]), int(group.owner[i]), float(product[p, i] / norm[some[p]])

    def by_meaning(self, hashes: np.ndarray, blocks: Blocks) -> Iterator[tuple[int, int, float]]:
        """``(passage, item, cosine)`` of the passages near one of an item's in the latent space."""
        latent = self.corpus.latent(slot(hashes), blocks)
        for k in range(0, len(latent), TOGETHER):
            product = latent[k:k + TOGETHER] @ self.latent.T
            for p, i in zip(*np.nonzero(product >= MEANING)):
                yield k + int(p), int(self.owner[i]), float(product[p, i])

    def common(self, i: int, around: np.ndarray, meaning: bool) -> float | None:
        """The share of an item's words found in order, None if it isn't there."""
        item, answer = self.items[i], self.answers[i]
        share = common_words(item, around) / len(item)
        alike = None
        if meaning and KEPT <= share < COMMON:
            alike = self.corpus.alike(around, item)
            share = common_words(item, around, alike) / len(item)
        if share < COMMON or common_words(self.numbers[i], around) < COMMON * len(self.numbers[i]):
            return None
        alike = None if alike is None else self.corpus.alike(around, answer)
        return share if common_words(answer, around, alike) >= ANSWER * len(answer) else None

    def search(self, array: pa.Array) -> Iterator[tuple[int, int, float, float]]:
        """``(text, item, cosine, share of words in common)`` of every leak found in some texts."""
        hashes, first = words(array)
        blocks = Blocks.of(first)
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for meaning, candidates in ((False, self.by_words(find_words(self.vocabulary, hashes), blocks)), (True, self.by_meaning(hashes, blocks))):
            near: dict[tuple[int, int], float] = {}
            for p, i, cosine in candidates:
                near[i, p] = max(near.get((i, p), 0.0), cosine)
            checked = (-1, -1, 0)
            for (i, p), cosine in sorted(near.items()):
                text, start = int(blocks.owner[p]), int(blocks.start[p])
                if meaning and (text, i) in best:
                    continue
                # A long item has many passages near each other. One check, reaching further, serves those within a quarter of its length.
                step = len(self.items[i]) // (4 * STRIDE) * STRIDE
                if checked[:2] == (i, text) and start <= checked[2] + step:
                    if (text, i) in best:
                        best[text, i] = max(best[text, i], (best[text, i][0], cosine))
                    continue
                checked = (i, text, start)
                reach = len(self.items[i]) + step
                share = self.common(i, hashes[max(first[text], start - reach):min(first[text + 1], blocks.end[p] + reach)], meaning)
                if share is not None:
                    best[text, i] = max(best.get((text, i), (0.0, 0.0)), (share, cosine))
        for (text, i), (share, cosine) in best.items():
            yield text, i, cosine, share


def slot(hashes: np.ndarray) -> np.ndarray:
    """The slot in which a word is counted."""
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def add_up(docs: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int) -> np.ndarray:
    """The sum of what ``work`` makes of each task's texts, ``size`` numbers each time. Tasks add them up page by page."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = np.pad(work(batches), (0, -size % PAGE))
        cuts = pa.array(np.arange(0, len(numbers) + 1, PAGE, dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cuts) - 1)), pa.ListArray.from_arrays(cuts, pa.array(numbers))], names=["page", "numbers"])

    def add(parts: pa.Table) -> pa.Table:
        numbers = pc.list_flatten(parts.column("numbers")).to_numpy().reshape(-1, PAGE).sum(axis=0)
        return pa.table({"page": parts.column("page")[:1], "numbers": [numbers]})

    schema = "page long, numbers array<double>"
    out = np.zeros((-(-size // PAGE), PAGE))
    for row in docs.select("text").mapInArrow(write, schema).groupBy("page").applyInArrow(add, schema).toArrow().to_batches():
        out[row.column("page").to_numpy()] = row.column("numbers").flatten().to_numpy().reshape(-1, PAGE)
    return out.ravel()[:size]


def find_words(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of words in the vocabulary, its length for other words."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at, len(vocabulary))


def word_weights(docs: DataFrame, *places: tuple[Callable[[np.ndarray], np.ndarray], int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Weights of the words at each place, and in how many documents they occur, for each way of placing words and its number of
    places. Words beyond the last place aren't counted. One pass over the documents serves all ways."""
    starts = np.cumsum([0, *(size for _, size in places)])

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        found = np.zeros(starts[-1] + 1)
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = words(part.column("text"))
                owner = np.repeat(np.arange(part.num_rows), np.diff(first))
                for (place, size), start in zip(places, starts):
                    at = place(hashes)
                    pairs = np.sort((owner * size + at)[at < size])
                    found[start:start + size] += np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)]] % size, minlength=size)
                found[-1] += part.num_rows
        return found

    found = add_up(docs, count, starts[-1] + 1)
    return [(np.log((found[-1] + 1) / (part + 0.5)).clip(0.01), part) for part in np.split(found[:-1], starts[1:-1])]


def read_corpus(docs: DataFrame, vocabulary: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """Weigh the words and find the latent space of all passages. The exact weights of a vocabulary come with it.

    With ``A`` for the weighted passages, each of length one, and random directions ``G``, tasks add up ``A' A G`` over their
    passages. The strongest directions of ``A`` follow from these sums alone (Nystrom's method), so one pass is enough. The sums
    are as large as the space whatever a task reads, so there is one task for each core.
    """
    (weights, frequency), (exact, _) = word_weights(docs, (slot, SLOTS), (functools.partial(find_words, vocabulary), len(vocabulary)))
    # Words of a single document have no company to be known by.
    known = np.argsort(-frequency, kind="stable")[:KNOWN]
    known = known[frequency[known] > 1]
    rows = np.full(SLOTS, len(known), np.int32)
    rows[known] = np.arange(len(known))
    if not len(known):
        return Corpus(weights, rows, np.zeros((1, 1), np.float32), np.zeros((1, 1), np.float32)), exact
    weight = np.append(weights[known], 0)[:, None].astype(np.float32)
    random = np.linalg.qr(np.random.default_rng(42).normal(size=(len(known), min(SKETCH, len(known)))))[0]
    directions = np.vstack([random, np.zeros((1, random.shape[1]))]).astype(np.float32) * weight
    shared = docs.sparkSession.sparkContext.broadcast((weights, rows, weight[:, 0], directions))

    def sketch(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        weights, rows, weight, directions = shared.value
        out = np.zeros(directions.shape[::-1])
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, first = words(part.column("text"))
                blocks = Blocks.of(first)
                at = np.append(rows[slot(hashes)], len(weight) - 1)
                size = blocks.lengths(weights[slot(hashes)])
                around = np.zeros((len(blocks.at), len(out)), np.float32)
                for k in range(0, len(size), TOGETHER):
                    some = np.arange(k, min(k + TOGETHER, len(size)))
                    product = blocks.sums(directions, at, some) / size[some, None].astype(np.float32) ** 2
                    around[blocks.block[some]] += product
                    around[blocks.following[some]] += product
                places = at[blocks.at].ravel()
                for total, column in zip(out, around.T):
                    total += np.bincount(places, np.repeat(column, STRIDE), len(total))
        return (out * weight).T[:-1].ravel()

    cores = docs.sparkSession.sparkContext.defaultParallelism
    sums = add_up(docs.coalesce(cores), sketch, random.size).reshape(random.shape)
    core = random.T @ sums
    size, turn = np.linalg.eigh((core + core.T) / 2)
    kept = size > 1e-6 * size[-1]
    left, strength, _ = np.linalg.svd(sums @ (turn[:, kept] / np.sqrt(size[kept])), full_matrices=False)
    basis = np.vstack([left[:, :RANK], np.zeros((1, min(RANK, left.shape[1])))])
    direction = basis * strength[:RANK]
    direction /= np.maximum(np.linalg.norm(direction, axis=1, keepdims=True), 1e-12)
    return Corpus(weights, rows, (basis * weight).astype(np.float32), direction.astype(np.float32)), exact


def group_passages(passages: list[np.ndarray], owner: np.ndarray, weights: np.ndarray) -> Group:
    """Tables of some passages' weighted words. A word counts once in a passage, so half of a copy's weight always reaches half
    of the passage's length."""
    known, at = np.unique(np.concatenate(passages), return_inverse=True)
    matrix = np.zeros((len(known) + 1, len(passages)))
    matrix[at, np.repeat(np.arange(len(passages)), [len(x) for x in passages])] = weights[known][at]
    norm = np.linalg.norm(matrix, axis=0)
    rows = np.full(len(weights), len(known), np.int32)
    rows[known] = np.arange(len(known))
    return Group(rows, (matrix * np.append(weights[known], 0)[:, None] / norm).astype(np.float32), norm, owner)


def build_index(corpus: Corpus, rows: pd.DataFrame, vocabulary: np.ndarray, weights: np.ndarray, text: str, item: str) -> Index:
    """Index a block of items, given its words and their weights."""
    hashes, first = words(pa.array(rows[text], pa.string()))
    full = np.flatnonzero(np.diff(first))
    weights = np.append(weights, np.median(weights))
    items = [hashes[first[i]:first[i + 1]] for i in full]
    last = [[x for x in SENTENCE_END.split(rows[text][i]) if re.search(r"[^\W_]", x)] for i in full]
    answers = [a if len(a := words(pa.array(x[-1:], pa.string()))[0]) else i for x, i in zip(last, items)]
    cut = [np.array_split(x, -(-len(x) // PASSAGE)) for x in items]
    passages, owner = [x for parts in cut for x in parts], np.repeat(np.arange(len(items)), [len(parts) for parts in cut])
    places = [np.searchsorted(vocabulary, x) for x in passages]
    groups = [group_passages(places[k:k + GROUP], owner[k:k + GROUP], weights) for k in range(0, len(places), GROUP)]
    latent = corpus.latent(slot(np.concatenate(passages)), Blocks.of(np.cumsum([0, *map(len, passages)])))
    return Index([rows[item][i].item() if hasattr(rows[item][i], "item") else rows[item][i] for i in full], items, answers,
                 [numbers(rows[text][i]) for i in full], vocabulary, weights, groups, corpus, latent, owner)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id") -> DataFrame:
    """``(key, item, cosine, common)`` of each document and each benchmark item that it contains.

    ``common`` is the share of the item's words found in order. Null and empty texts and items match nothing. The index of a
    block of items is some two hundred megabytes at most and goes to every executor.
    """
    docs = docs.select(key, F.col(text).alias("text"))
    benchmark = benchmark.where(F.col("text").isNotNull() & F.col(item).isNotNull()).select(item, "text")
    n_blocks = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    schema = docs.select(key).schema.add(item, benchmark.schema[item].dataType).add("cosine", "double").add("common", "double")
    out = docs.sparkSession.createDataFrame([], schema)
    corpus = None
    for k in range(n_blocks):
        block = benchmark if n_blocks == 1 else benchmark.where(F.pmod(F.xxhash64(item, "text"), F.lit(n_blocks)) == k)
        rows = block.select(item, "text").toPandas()
        vocabulary = np.unique(words(pa.array(rows["text"], pa.string()))[0])
        if not len(vocabulary):
            continue
        if corpus is None:
            corpus, weights = read_corpus(docs, vocabulary)
        else:
            weights = word_weights(docs, (functools.partial(find_words, vocabulary), len(vocabulary)))[0][0]
        index = build_index(corpus, rows, vocabulary, weights, "text", item)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found = list(shared.value.search(part.column("text")))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(key).take(pa.array([x[0] for x in found], pa.int64())), pa.array([shared.value.ids[x[1]] for x in found]).cast(kind),
                         pa.array([x[2] for x in found], pa.float64()), pa.array([x[3] for x in found], pa.float64())], names=schema.names)

        kind = pa.from_numpy_dtype(np.dtype(type(index.ids[0]))) if isinstance(index.ids[0], int) else pa.string()
        out = out.union(docs.mapInArrow(search, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without any benchmark item. Documents with null keys stay."""
    return docs.join(find_leaks(docs, benchmark, key, text).select(key).distinct(), key, "left_anti").select(docs.columns)
