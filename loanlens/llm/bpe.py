"""Exact byte-pair encoding in linear time, and decoding from an offset table.

Merging pairs step by step is slow on long pieces. Instead an Aho-Corasick automaton
finds the longest token at each place, and a token is accepted if it can stand
beside the one before it: no merge that comes earlier would have joined bytes across their
border. If it can't, the next shorter token is tried, and if none fits, the encoder goes
one token back. Positions found hopeless are never tried again. The accepted sequence is
the one that the merges give.

Text is first cut before each run of white space; no merge crosses such a cut, so
the ids of each distinct piece are computed once and kept in a bounded table.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from loanlens.llm.text import map_texts

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: The split rule of byte-level vocabularies with 50,257 ids.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
#: Bytes, roughly, that each table of seen pieces, words and token pairs gathers before its older half goes.
KEPT_BYTES = 16 << 20
#: Longer pieces are rarely seen again.
LONG = 100
NEVER = 1 << 60


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Table(dict):
    """Results of a function by argument: the last ``KEPT_BYTES`` and those before that are still in use."""

    def __init__(self, work: Callable):
        super().__init__()
        self.work, self.older, self.size = work, {}, 0

    def forget(self) -> None:
        self.clear()
        self.older, self.size = {}, 0

    def __missing__(self, key):
        if self.size >= KEPT_BYTES:
            self.older, self.size = dict(self), 0
            self.clear()
        value = self.older.get(key)
        self[key] = value = self.work(key) if value is None else value
        self.size += 150 + (len(key) + len(value) if isinstance(value, bytes) else 0)
        return value


class Codec:
    """Encoder and decoder of one vocabulary."""

    def __init__(self, file: bytes):
        self.pieces, self.words = Table(self.piece), Table(self.word)
        self.pairs = Table(lambda pair: self.fits(*pair))
        self.starts = Table(lambda text: next(self.longest.iter_long(text))[1])
        model = json.loads(file)
        names = byte_names()
        spelt = {word: bytes(names[c] for c in word) for word in model["model"]["vocab"]}
        ids = model["model"]["vocab"]
        special = {x["content"]: x["id"] for x in model.get("added_tokens", [])}
        size = max([*ids.values(), *special.values()]) + 1
        self.token = [b""] * size
        for word, i in ids.items():
            self.token[i] = spelt[word]
        self.rank, self.halves, self.merges = [-1] * size, [(-1, -1)] * size, {}
        usable = {self.token[i]: i for i in ids.values() if len(self.token[i]) == 1}
        for rank, merge in enumerate(model["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b, joined = ids[a], ids[b], ids[a + b]
            self.merges[a, b] = rank
            if self.token[joined] not in usable and self.fits(a, b, rank):
                self.rank[joined], self.halves[joined] = rank, (a, b)
                usable[self.token[joined]] = joined
        self.longest = ahocorasick.Automaton()
        self.shorter: list[int | None] = [None] * size
        for token, i in usable.items():
            self.longest.add_word(token.decode("latin-1"), i)
            self.shorter[i] = next((usable[token[:k]] for k in range(len(token) - 1, 0, -1) if token[:k] in usable), None)
        self.longest.make_automaton()
        for word, i in special.items():
            self.token[i] = word.encode()
        self.special = special
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.sizes = [len(x) for x in self.token]
        self.reach, lengths = max(self.sizes), np.array(self.sizes)
        self.lengths, self.offsets = lengths, np.cumsum(lengths) - lengths
        self.bytes = np.frombuffer(b"".join(self.token), np.uint8)

    def fits(self, a: int, b: int, limit: int = NEVER) -> bool:
        """Whether tokens ``a`` and ``b`` stay apart under all merges before ``limit``.

        Goes back in time: the half formed last is taken apart, and the two tokens
        that then touched must not have had an earlier merge of their own.
        """
        rank, merges, halves = self.rank, self.merges, self.halves
        while merges.get((a, b), NEVER) >= limit:
            if rank[a] > rank[b]:
                limit, a = rank[a], halves[a][1]
            elif rank[b] >= 0:
                limit, b = rank[b] + 1, halves[b][0]
            else:
                return True
        return False

    def word(self, text: str) -> bytes:
        """Packed ids of one word; the automaton reads a character for each byte."""
        text = text.encode().decode("latin-1")
        pairs, shorter, lengths = self.pairs, self.shorter, self.sizes
        greedy = [i for _, i in self.longest.iter_long(text)]
        if all(map(pairs.__getitem__, zip(greedy, greedy[1:]))):
            return array("I", greedy).tobytes()
        # Token k of the path so far ends at ends[k]; the path starts with what fits of the longest tokens.
        n, reach, starts, hopeless = len(text), self.reach, self.starts, set()
        out, ends, at, token = [], [0], 0, greedy[0]
        while at < n:
            last = out[-1] if out else None
            while token is not None and (at + lengths[token] in hopeless or last is not None and not pairs[last, token]):
                token = shorter[token]
            if token is None:
                hopeless.add(at)
                ends.pop()
                at, token = ends[-1], shorter[out.pop()]
            else:
                at += lengths[token]
                out.append(token)
                ends.append(at)
                token = starts[text[at:at + reach]] if at < n else None
        return array("I", out).tobytes()

    def piece(self, text: str) -> bytes:
        return b"".join([self.words[w] if len(w) < LONG else self.word(w) for w in WORDS.findall(text)])

    def plain(self, text: str) -> bytes:
        """Packed ids of a text without special tokens."""
        return b"".join([self.pieces[x] if len(x) < LONG else self.piece(x) for x in PIECES.findall(text)])

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian 32-bit integers. Special tokens written out in
        the text get their own ids."""
        if self.cut is None or not self.cut.search(text):
            return self.plain(text)
        return b"".join(array("I", [self.special[x]]).tobytes() if x in self.special else self.plain(x)
                        for x in self.cut.split(text))

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids in UTF-8; bytes that are no character become U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths, lengths)
        return self.bytes[np.repeat(self.offsets[ids], lengths) + within].tobytes().decode("utf-8", "replace").encode()


@functools.lru_cache(2)
def _codec(file: bytes) -> Codec:
    return Codec(file)


def _forget(file: bytes) -> None:
    """Empty the tables when a task ends: workers live on, with other work to do."""
    for table in (c := _codec(file)).pieces, c.words, c.pairs, c.starts:
        table.forget()


def _shared(docs: DataFrame, tokenizer: str):
    """The vocabulary file (some megabytes at most), sent to each executor once."""
    with open(tokenizer, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def _lists(packed: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(x) // 4 for x in packed)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each text. A null text has none, like an empty one."""
    file = _shared(docs, tokenizer)

    def work(part: pa.RecordBatch) -> list:
        codec = _codec(file.value)
        return [_lists([codec.encode(x or "") for x in part.column(text).to_pylist()])]

    return map_texts(docs, work, "ids array<int>", keep, text, lambda: _forget(file.value))


def round_trip(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode each text and decode its ids again, and add what proves both: the number
    of tokens and SHA-256 digests of the ids (32-bit, little-endian) and of the decoded text."""
    file = _shared(docs, tokenizer)

    def work(part: pa.RecordBatch) -> list:
        codec = _codec(file.value)
        packed = [codec.encode(x or "") for x in part.column(text).to_pylist()]
        decoded = [codec.decode(np.frombuffer(x, "<u4")) for x in packed]
        return [np.array([len(x) // 4 for x in packed], np.int64),
                pa.array([hashlib.sha256(x).hexdigest() for x in packed]),
                pa.array([hashlib.sha256(x).hexdigest() for x in decoded])]

    return map_texts(docs, work, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep, text,
                     lambda: _forget(file.value))


def decode(encoded: DataFrame, tokenizer: str, ids: str = "ids") -> DataFrame:
    """Replace the column of ids by ``text``, what they decode to; null ids give an empty text."""
    file = _shared(encoded, tokenizer)
    kept = [c for c in encoded.columns if c not in (ids, "text")]
    schema = encoded.select(*kept).schema.add("text", "string")

    def run(batches):
        codec = _codec(file.value)
        for batch in batches:
            texts = [codec.decode(np.array(x or [], np.int64)).decode() for x in batch.column(ids).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    return encoded.mapInArrow(run, schema)
