"""Archives come back whole, and damaged ones lose only what was damaged."""

from __future__ import annotations

import os
import random

import pyarrow as pa

from loanlens.llm import warc


def contents(data: bytes, cuts: int = 1) -> tuple[list[int], list[tuple[int, int]]]:
    """Keys and gaps, read in ``cuts`` ranges."""
    archive = warc.Archive(pa.BufferReader(data), len(data))
    step = -(-len(data) // cuts)
    found = [x for k in range(cuts) for x in archive.read(k * step, (k + 1) * step)]
    return [x[2]["record"] for x in found if x[2]], [x[:2] for x in found if x[2] is None]


def test_salvage():
    """The damage is made for the test: bytes overwritten, cut out and cut off."""
    rng = random.Random(8)
    members = [warc.record(i, "http://x/", rng.randbytes(rng.randrange(3000)) + b"WARC/1.1\r\n" * (i % 3), None) for i in range(60)]
    starts = [sum(map(len, members[:i])) for i in range(61)]
    data = b"".join(members)
    for cuts in (1, 4, 17):
        assert contents(data, cuts) == (list(range(60)), [])
    bad = bytearray(data)
    bad[starts[5] + 30] ^= 255
    bad[starts[20]:starts[20] + 3] = b"???"
    for cuts in (1, 4):
        assert contents(bytes(bad), cuts) == ([i for i in range(60) if i not in (5, 20)], [(starts[5], starts[6]), (starts[20], starts[21])])
    assert contents(data[:starts[7] + 9] + data[starts[9]:-5])[0] == [i for i in range(59) if i not in (7, 8)]
    plain = b"".join(warc.zlib.decompress(x, 31) for x in members[::3])
    assert contents(plain)[0] == list(range(0, 60, 3))
    assert contents(plain + plain[:60]) == (list(range(0, 60, 3)), [(len(plain), len(plain) + 60)])
    assert contents(b"junk" + plain[:-1])[0] == list(range(0, 57, 3))


def test_headers_of_any_length():
    """The long header field is made up for the test."""
    plain = warc.zlib.decompress(warc.record(1, "http://x/", b"page", None), 31)
    long = plain.replace(b"\r\n", b"\r\nX-Note: " + b"n" * (5 << 20) + b"\r\n", 1)
    assert contents(long + plain) == ([1, 1], [])


def foreign(fields: dict, block: bytes) -> bytes:
    """A record as other writers make them; its contents are made up for the test."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.0\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, tmp_path):
    http, body = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n", b"<p>hello</p>"
    chunked = http[:-2] + b"Transfer-Encoding: chunked\r\n\r\n"
    reply = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:2>", "Content-Type": "application/http; msgtype=response", "WARC-Target-URI": "http://a/"}
    sha256 = warc.hashlib.sha256(body).hexdigest()
    records = [
        foreign({"WARC-Type": "warcinfo", "WARC-Record-ID": "<urn:uuid:1>", "X-Note": "one\r\n two"}, b"software: x"),
        foreign(reply | {"WARC-Payload-Digest": f"sha1:{warc.digest(body)}", "WARC-Block-Digest": f"sha1:{warc.digest(http + body)}"}, http + body),
        foreign(reply | {"WARC-Record-ID": "<urn:uuid:3>", "WARC-Payload-Digest": f"sha256:{sha256}"}, http + body),
        foreign(reply | {"WARC-Record-ID": "<urn:uuid:4>", "WARC-Payload-Digest": f"sha1:{warc.digest(body)}"}, chunked + b"c\r\n" + body + b"\r\n0\r\n\r\n"),
        foreign({"WARC-Type": "revisit", "WARC-Record-ID": "<urn:uuid:5>", "WARC-Refers-To": "<urn:uuid:2>"}, http),
        foreign({"WARC-Type": "request", "WARC-Record-ID": "<urn:uuid:6>", "Content-Type": "application/http"}, b"GET / HTTP/1.1\r\n\r\n"),
    ]
    bad = foreign(reply | {"WARC-Payload-Digest": f"sha1:{warc.digest(b'other')}"}, http + body)
    packed = [warc.zlib.compress(x, wbits=31) for x in records]
    files = {"plain": b"".join(records), "members": b"".join(packed), "one": warc.zlib.compress(b"".join(records), wbits=31),
             "damaged": b"".join(packed[:3]) + warc.zlib.compress(bad, wbits=31) + b"".join(packed[3:]), "plain_damaged": b"".join(records[:3]) + bad + b"".join(records[3:])}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    archives = spark.createDataFrame([(str(tmp_path / name), len(data)) for name, data in files.items()], "file string, bytes long")
    rows = warc.read(archives).orderBy("file", "start", "record_id").collect()
    for name in files:
        mine = [r for r in rows if r.file.endswith(f"/{name}")]
        assert [r.record_id for r in mine if not r.gap] == [f"urn:uuid:{k}" for k in range(1, 7)]
        assert sum(r.gap for r in mine) == ("damaged" in name)
        found = {r.record_id[-1]: r for r in mine if not r.gap}
        assert found["2"].payload == found["3"].payload == body and found["2"].payload_digest == warc.digest(body) and found["3"].payload_digest == sha256
        assert (found["1"].payload, found["6"].payload, found["5"].payload, found["5"].refers_to_id, found["5"].record) == (b"software: x", b"", None, "urn:uuid:2", None)


def test_round_trip(spark, tmp_path):
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000, "", "one", "line\r\n\r\nline"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}\n", h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, payload int")
    archives = warc.write(pages, str(tmp_path / "out"))
    rows = {r.record: r for r in warc.read(archives).collect()}
    assert len(rows) == len(html) == sum(r.records for r in archives.collect())
    assert not any(r.gap for r in rows.values())
    for i, h in enumerate(html):
        last = max(k for k, x in enumerate(html) if (x or "") == (h or ""))
        body = (h or "").encode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == last else ("revisit", last))
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(body), warc.digest(body))
        assert rows[i].payload == (body if i == last else None)
    assert len(os.listdir(tmp_path / "out")) == archives.count()
    assert warc.read(warc.write(pages.limit(0), str(tmp_path / "none"))).count() == 0
