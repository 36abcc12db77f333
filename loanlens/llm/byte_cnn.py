"""Text quality from a small convolutional network over bytes, in NumPy.

Bytes fall into sixteen classes (letters, digits, kinds of punctuation, a word that repeats the one before it). Learned
filters look at six bytes at every second place. Their responses are averaged over chunks of 256 bytes that overlap by half and cover the
whole text; the strongest chunk of each filter counts, and a logistic unit combines them into one probability.
A filter is kept as three tables over pairs of classes, so a response takes three lookups and no multiplication.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanlens.llm.text import Texts, map_texts

FILTERS = 16
#: Places in half a chunk, each two bytes apart.
HALF = 64
CLASSES = np.zeros(256, np.uint8)
for number, members in enumerate([b" ", b"\n\r\t", b"aeiouy", b"bcdfghjklmnpqrstvwxz", bytes(range(65, 91)), b"0123456789", b".,", b"!?", b"|<>", b"#*$%&",
                                  b"\"'()[]{}", b"-_=/+:;@~^\\`", bytes(range(192, 256)), bytes(range(128, 192))], 1):
    CLASSES[list(members)] = number
REPEATED = 15


@dataclasses.dataclass
class Blocks:
    """Texts cut into half chunks: three pair codes for each place, the places in use, and where each text's half chunks begin."""
    codes: np.ndarray
    used: np.ndarray
    first: np.ndarray


def blocks(array: pa.Array) -> Blocks:
    """An empty text has one half chunk without places."""
    texts = Texts(array)
    starts, ends, first = texts.words()
    classes = CLASSES[texts.data]
    hashes = texts.hashes(starts, ends)
    same = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
    same = same[~np.isin(same, first)]
    edge = np.zeros(len(classes) + 1, np.int32)
    edge[starts[same]] += 1
    np.add.at(edge, ends[same], -1)
    classes[np.cumsum(edge[:-1]) > 0] = REPEATED
    size = np.diff(texts.ends)
    n = np.maximum(1, -(-size // (2 * HALF)))
    begin = np.concatenate([[0], np.cumsum(n)])
    padded = np.zeros(begin[-1] * 2 * HALF + 6, np.uint8)
    padded[np.arange(len(classes)) + np.repeat(begin[:-1] * 2 * HALF - texts.ends[:-1], size)] = classes
    pairs = padded[:-1:2] * 16 + padded[1::2]
    codes = np.stack([pairs[k:k + begin[-1] * HALF] for k in range(3)])
    used = np.minimum(HALF, np.maximum(0, -(-np.repeat(size, n) // 2) - HALF * (np.arange(begin[-1]) - np.repeat(begin[:-1], n))))
    return Blocks(codes.reshape(3, -1, HALF), used, begin)


@dataclasses.dataclass
class Network:
    """Filter tables ``(3, 256, FILTERS)``, filter offsets, and the weights of the pooled responses with the constant last."""
    tables: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray

    def pool(self, b: Blocks) -> tuple[np.ndarray, np.ndarray]:
        """The largest mean response of each text and filter, and the half chunk in which that chunk begins."""
        sums = np.empty((len(b.used), FILTERS), np.float32)
        for at in range(0, len(sums), 2048):
            now = slice(at, at + 2048)
            out = self.tables[0].take(b.codes[0, now], axis=0)
            out += self.tables[1].take(b.codes[1, now], axis=0)
            out += self.tables[2].take(b.codes[2, now], axis=0)
            out += self.offsets
            np.maximum(out, 0, out=out)
            out *= (np.arange(HALF) < b.used[now, None])[:, :, None]
            sums[now] = out.sum(axis=1)
        last = np.zeros(len(sums), bool)
        last[b.first[1:] - 1] = True
        after = np.where(last, 0, np.append(b.used[1:], 0))
        means = (sums + np.where(last[:, None], 0, np.vstack([sums[1:], sums[:1]]))) / np.maximum(b.used + after, 8)[:, None]
        best = np.maximum.reduceat(means, b.first[:-1], axis=0)
        where = np.empty(best.shape, np.int64)
        for i, (x, y) in enumerate(zip(b.first[:-1], b.first[1:])):
            where[i] = x if y == x + 1 else x + means[x:y].argmax(axis=0)
        return best, where

    def score(self, array: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        if not len(array):
            return np.zeros(0)
        return 1 / (1 + np.exp(-np.clip(self.pool(blocks(array))[0] @ self.weights[:-1] + self.weights[-1], -30, 30).astype(float)))

    def gradients(self, b: Blocks, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss; only the strongest chunk of each filter has a part in it."""
        best, where = self.pool(b)
        error = (1 / (1 + np.exp(-np.clip(best @ self.weights[:-1] + self.weights[-1], -30, 30))) - label) / len(label)
        weights = np.append(error @ best, error.sum())
        tables, offsets = np.zeros((3, 256 * FILTERS)), np.zeros(FILTERS)
        two = where + 1 < b.first[1:, None]
        after = np.minimum(where + 1, len(b.used) - 1)
        count = np.maximum(b.used[where] + np.where(two, b.used[after], 0), 8)
        slope = error[:, None] * self.weights[:-1] / count
        f = np.arange(FILTERS)[None, :, None]
        for half, valid in ((where, np.ones_like(two)), (after, two)):
            codes = b.codes[:, half]
            response = self.offsets[f] + sum(self.tables[k][codes[k], f] for k in range(3))
            flow = slope[:, :, None] * ((response > 0) & valid[:, :, None] & (np.arange(HALF) < b.used[half][:, :, None]))
            offsets += flow.sum(axis=(0, 2))
            for k in range(3):
                tables[k] += np.bincount((codes[k].astype(np.int64) * FILTERS + f).ravel(), flow.ravel(), 256 * FILTERS)
        return [tables.reshape(3, 256, FILTERS), offsets, weights]


def fit(examples: DataFrame, epochs: int = 12, batch: int = 64, rate: float = 0.03, seed: int = 0) -> Network:
    """Train on a bounded sample of ``(text, label)`` by Adam steps on the driver. Without labels of both kinds the
    network gives every text the labels' mean, or one half."""
    rows = examples.select("text", "label").toPandas().sort_values("text", ignore_index=True)
    label = rows["label"].to_numpy(float)
    rng = np.random.default_rng(seed)
    mean = np.clip(label.mean() if len(label) else 0.5, 0.01, 0.99)
    net = Network(rng.normal(0, 0.3, (3, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  np.append(rng.normal(0, 0.3, FILTERS), np.log(mean / (1 - mean))).astype(np.float32))
    if len(set(label)) < 2:
        net.weights[:-1] = 0
        return net
    values = [net.tables, net.offsets, net.weights]
    means, squares, step = [np.zeros(v.shape) for v in values], [np.zeros(v.shape) for v in values], 0
    steps = epochs * -(-len(rows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(rows), batch):
            chosen = order[at:at + batch]
            step += 1
            for v, m, s, g in zip(values, means, squares, net.gradients(blocks(pa.array(rows["text"][chosen], pa.string())), label[chosen])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                v -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def score(docs: DataFrame, network: Network, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability of good quality. A null text counts as empty."""
    return map_texts(docs, lambda part: [network.score(part.column(text))], "score double", keep, text)
