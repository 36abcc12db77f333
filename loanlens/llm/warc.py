"""Write web pages as WARC archives, and read archives back even where they are damaged.

Each record is a gzip member of its own. Pages with equal payloads are stored once: the one with the
largest key is a response, the others are revisits that refer to it. The reader takes byte ranges of archives as
tasks, and archives may come from any writer. It checks each member's checksum, version line and lengths, and the digests where
they are stated; after a failed check it looks for the next valid member or version line, goes on from there, and reports the
bytes between as a gap. A member is unpacked whole, so an archive packed as a single one needs as much memory as it holds.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import ensure_checkpoint_dir, workspace

ARCHIVE_BYTES = 256 << 20
SPLIT_BYTES = 16 << 20
#: Tasks that read archives, at most; each then reads several ranges.
READ_TASKS = 10_000
READ_BYTES = 1 << 18
GZIP, VERSION = b"\x1f\x8b\x08", b"WARC/1."
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Record ids made here, which hold a page's key.
OWN_ID = re.compile(r"urn:page:(-?\d+)")
DIGESTS = ("sha1", "sha256", "sha512", "md5")
FIELDS = ("file string, start long, end long, gap boolean, record long, record_id string, record_type string, refers_to long, refers_to_id string, url string, "
          "payload_bytes long, payload_digest string, payload binary")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(key: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member. A revisit has no payload, but its digest and length."""
    block = HTTP if refers_to is not None else HTTP + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{key}>",
            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest(payload)}",
            "X-Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + pack.flush()


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", least: int = 0) -> DataFrame:
    """Write one record for each page into archives in ``folder``, which all executors must share. A null payload is empty.

    Payloads under ``least`` bytes are always stored as responses, and pages with the same key as records with the same id. Returns ``(file, bytes, records)`` of the
    finished archives; files that a lost task left behind aren't listed.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    same = F.when(F.octet_length("payload") >= least, F.sha2("payload", 256))
    copies = (rows.select(same.alias("same"), "key").groupBy("same").agg(F.max("key").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and same is not null").select("same", "first"))
    records = (rows.withColumn("same", same).join(copies, "same", "left")
               .select("key", "url", "payload", F.when(F.col("first") != F.col("key"), F.col("first")).alias("refers_to")))

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        out, name, size, n = None, "", 0, 0
        done = []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("key", "url", "payload", "refers_to"))):
                if out is None:
                    name, size, n = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                k, u, p, r = (x.as_py() for x in row)
                member = record(k, u, p.encode(), r)
                out.write(member)
                size, n = size + len(member), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    done.append((f"{folder}/{name}", size, n))
                    out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", size, n))
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         names=["file", "bytes", "records"])

    return records.mapInArrow(save, "file string, bytes long, records long").checkpoint()


class Archive:
    """Records of one archive by position. Holds the record at hand and what was read ahead."""

    def __init__(self, file, size: int):
        self.file, self.size = file, size

    def at(self, start: int, n: int = READ_BYTES) -> bytes:
        return self.file.read_at(min(n, self.size - start), start) if start < self.size else b""

    def member(self, start: int) -> tuple[list[dict], int] | None:
        """The record that starts here, or all records of a compressed member, and where it ends; None if any check fails."""
        head = self.at(start, 16)
        if head.startswith(GZIP):
            unpack, parts, at = zlib.decompressobj(31), [], start
            try:
                while not unpack.eof:
                    data = self.at(at)
                    if not data:
                        return None
                    parts.append(unpack.decompress(data))
                    at += len(data)
                    if len(parts) == 1 and len(parts[0]) >= len(VERSION) and not parts[0].startswith(VERSION):
                        return None
            except zlib.error:
                return None
            data, done, records = b"".join(parts), 0, []
            while done < len(data):
                if not (parsed := parse(data, done)):
                    return None
                records.append(parsed[0])
                done = parsed[1]
            return (records, at - len(unpack.unused_data)) if records else None
        if head.startswith(VERSION):
            data, n = b"", READ_BYTES
            while b"\r\n\r\n" not in data and len(data) < self.size - start:
                data, n = self.at(start, n), 2 * n
                if any(b":" not in line and line[:1] not in b" \t" for line in data.split(b"\r\n\r\n")[0].split(b"\r\n")[1:-1]):
                    return None
            length = content_length(data)
            if length is None or b"\r\n\r\n" not in data:
                return None
            parsed = parse(self.at(start, data.index(b"\r\n\r\n") + 8 + length))
            return parsed and ([parsed[0]], start + parsed[1])
        return None

    def next_valid(self, start: int) -> int:
        """The first position from ``start`` on at which a valid record begins; the archive's end if none does."""
        at = start
        while at < self.size:
            data = self.at(at, READ_BYTES + len(VERSION))
            k = -1
            while (k := min((x for x in (data.find(GZIP, k + 1), data.find(VERSION, k + 1)) if x >= 0), default=-1)) >= 0:
                if k < READ_BYTES and self.member(at + k):
                    return at + k
            at += READ_BYTES
        return self.size

    def read(self, start: int, end: int) -> Iterator[tuple[int, int, dict | None]]:
        """``(start, end, record)`` of what begins in a range; None for a gap. The bytes before the range's first
        valid record belong to the range before, unless it is the archive's first."""
        at = start if start == 0 else self.next_valid(start)
        while at < min(end, self.size):
            if found := self.member(at):
                for one in found[0]:
                    yield at, found[1], one
                at = found[1]
            else:
                after = self.next_valid(at + 1)
                yield at, after, None
                at = after


def content_length(head: bytes) -> int | None:
    """The length that a record's header states."""
    for line in head.partition(b"\r\n\r\n")[0].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            return int(value)
    return None


def agrees(stated: str | None, data: bytes) -> bool:
    """Whether data has the stated digest, in base 32 or hexadecimal. Digests of unknown kinds aren't held against it."""
    kind, _, value = (stated or "").rpartition(":")
    kind = kind.lower().replace("-", "")
    if kind not in DIGESTS:
        return True
    found = hashlib.new(kind, data).digest()
    return value.upper().rstrip("=") in (base64.b32encode(found).decode().rstrip("="), found.hex().upper())


def number(name: str | None) -> int | None:
    """The page's key in a record id made here; None for others."""
    own = OWN_ID.fullmatch(name or "")
    return int(own[1]) if own else None


def parse(data: bytes, at: int = 0) -> tuple[dict, int] | None:
    """The fields of the record at a position, and where it ends, if its parts agree with each other.

    The payload of an HTTP message is its body, as it was sent; other records are payload as a whole, and revisits have none.
    """
    start = data.find(b"\r\n\r\n", at) + 4
    if start < 4 or not data.startswith(VERSION, at):
        return None
    length = content_length(data[at:start])
    if length is None or data[start + length:start + length + 4] != b"\r\n\r\n":
        return None
    lines = re.sub(r"\r\n[ \t]+", " ", data[at:start].decode("utf-8", "replace")).split("\r\n")[1:]
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    kind, size = head.get("warc-type"), head.get("x-payload-length")
    names = [head[x].strip("<>") if x in head else None for x in ("warc-record-id", "warc-refers-to")]
    block = data[start:start + length]
    if not kind or not names[0] or (size and not size.isdigit()) or not agrees(head.get("warc-block-digest"), block):
        return None
    stated, payload = head.get("warc-payload-digest"), None
    if kind != "revisit":
        message, _, payload = block.partition(b"\r\n\r\n") if head.get("content-type", "").lower().startswith("application/http") else (b"", b"", block)
        # The digest of a body sent in chunks may be that of the chunks or that of what they hold.
        if (size and len(payload) != int(size)) or (b"\ntransfer-encoding:" not in message.lower() and not agrees(stated, payload)):
            return None
        size = len(payload)
    return {"record": number(names[0]), "record_id": names[0], "record_type": kind, "refers_to": number(names[1]), "refers_to_id": names[1],
            "url": head.get("warc-target-uri"), "payload_bytes": None if size is None else int(size),
            "payload_digest": stated.rpartition(":")[2] if stated else None if payload is None else digest(payload), "payload": payload}, start + length + 4


def read(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives ``(file, bytes)``, and a row with ``gap`` set for each run of unreadable bytes.

    Each record has its id; ``record`` and ``refers_to`` are the page keys in ids that ``write`` made. Without ``payloads``
    they are checked but not returned.
    """
    splits = archives.select("file", "bytes", F.explode(F.sequence(F.lit(0), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(SPLIT_BYTES))).alias("start"))

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for start, end, found in Archive(file, row["bytes"]).read(row["start"], row["start"] + SPLIT_BYTES):
                        rows.append({"file": row["file"], "start": start, "end": end, "gap": found is None} | (found or {}) | ({} if payloads else {"payload": None}))
                        size += end - start
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"string": pa.string(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in FIELDS.split(", "))])
    # The list of ranges is tiny beside what it names, so Spark would merge it into one task if the number weren't given.
    return splits.repartition(max(1, min(splits.count(), READ_TASKS))).mapInArrow(load, FIELDS)


def new_folder(spark: SparkSession) -> str:
    """A folder of its own in the shared workspace."""
    return workspace(spark, "archives", uuid.uuid4().hex)
