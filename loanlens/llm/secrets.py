"""Find and mask secrets in texts.

Three patterns find named assignments, cloud access keys and long hexadecimal strings.
Keys without such a form are found by their randomness: inside every long run of key
characters a window slides along, and the Shannon entropy of its characters is kept up to
date from the counts of the character that enters and the one that leaves. Each character
class has its own threshold, since sixteen hexadecimal digits can't reach the entropy of
sixty-four base64 characters. Strings of well-known harmless forms are let through.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.text import map_texts

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
#: Kinds in their order at equal starts. A run has its least length in the pattern, which finds the same runs.
KINDS = ("assign", "access", "hex", "entropy")
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]{12,}"), re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
WINDOW = 24
#: Least entropy in bits of a window, by character class of the candidate.
CLASSES = ((re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.3), (re.compile(r"[A-Za-z0-9]+"), 3.9), (re.compile(r"[A-Za-z0-9+/_=-]+"), 4.0))
#: Harmless long strings: UUIDs, joined words and paths without random parts, dates and numbers.
ALLOWED = re.compile(r"""[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}
    |[/_=+-]*(?:(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]+)(?:[/_=+-]+|\Z))*""", re.X)
PLACEHOLDER = re.compile(r"example|placeholder|xxxx|your[_-]", re.I)
JOINTS = "/_=+-"
_GAIN = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 2)]
MASK = "[secret]"


def is_random(text: str, window: int = WINDOW) -> bool:
    """Whether any window of the string has the entropy of its character class."""
    least = next(bits for form, bits in CLASSES if form.fullmatch(text))
    # Entropy is log2(window) - total / window, where total sums n * log2(n) over the counts.
    most = (math.log2(window) - least) * window
    counts, total = dict.fromkeys(text, 0), 0.0
    for i, c in enumerate(text):
        n = counts[c]
        counts[c], total = n + 1, total + _GAIN[n + 1] - _GAIN[n]
        if i >= window:
            n = counts[old := text[i - window]]
            counts[old], total = n - 1, total + _GAIN[n - 1] - _GAIN[n]
        if i >= window - 1 and total <= most + 1e-9:
            return True
    return False


def is_harmless(text: str) -> bool:
    """Whether the string has a harmless form or is a placeholder. In ``name=value`` only the value can be one, and it
    doesn't excuse a name that is long enough to be a secret itself."""
    if ALLOWED.fullmatch(text):
        return True
    *names, value = text.rstrip("=").split("=")
    return bool(PLACEHOLDER.search(value)) and all(len(x) < WINDOW or ALLOWED.fullmatch(x) or PLACEHOLDER.search(x) for x in names)


def remainders(text: str, start: int, end: int, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What the known spans, in order of their starts, leave of a run, without the character that joins it to them."""
    at = start
    for _, a, b in known:
        if b <= start or a >= end:
            continue
        if a > at:
            yield at + (at > start and text[at] in JOINTS), a - (text[a - 1] in JOINTS)
        at = max(at, b)
    if at < end:
        yield at + (at > start and text[at] in JOINTS), end


def find(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind, in code points. Entropy
    adds only what the patterns leave of a run. A null text has none."""
    text = text or ""
    out = [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    out += [("access", *m.span()) for m in ACCESS.finditer(text)]
    out += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted(out, key=lambda x: x[1])
    for m in CANDIDATE.finditer(text):
        for start, end in remainders(text, *m.span(), known):
            if end - start >= WINDOW and not is_harmless(text[start:end]) and is_random(text[start:end]):
                out.append(("entropy", start, end))
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, an array of ``(kind, start, end)``."""
    def work(part: pa.RecordBatch) -> list:
        found = [[dict(zip(("kind", "start", "end"), x)) for x in find(t)] for t in part.column(text).to_pylist()]
        return [pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]

    return map_texts(docs, work, "secrets array<struct<kind: string, start: int, end: int>>", keep, text)


def mask(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every secret by a mask; spans that overlap share one. Texts without any stay
    as they are, null ones too."""
    def clean(value: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find(value):
            if start >= at:
                parts += [value[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, value[at:]]) if parts else value

    def work(part: pa.RecordBatch) -> list:
        return [pa.array([clean(t) for t in part.column(text).to_pylist()], pa.string())]

    columns = docs.columns
    return map_texts(docs, work, f"`{text}` string", columns, text).select(*[F.col(f"`{c}`") for c in columns])
