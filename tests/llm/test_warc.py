"""Archives of web captures: exact round trips, foreign archives and records put together again."""

import base64
import glob
import gzip
import hashlib
import io
import os

import pytest

from tessera.llm import warc

SCHEMA = "capture_id long, url string, payload binary, first long, size long, key string"
DATE = "2025-03-01T00:00:00Z"
PAGES = [
    (1, "http://a.test/x?q=1", b"<p>one</p>", None, None, None), (5, "http://b.test", b"<p>one</p>", 1, 1, "k"), (3, None, b"<p>one</p>", None, None, None),
    (4, "http://c.test/\r\nWARC-Type: odd", b"WARC/1.1\r\n\r\n\r\n", None, None, None), (6, "", b"", None, None, None), (7, "x", None, None, None, None),
    (8, "http://long.test", b"\xff\x00 long" * 500_000, None, None, None),
]


def stored(spark, path, pages=PAGES, **options):
    warc.write_captures(spark.createDataFrame(pages, SCHEMA), path, DATE, **options)
    return warc.assemble(warc.read_warc(spark, path))


def expected(pages, least=0):
    first, rows = {}, set()
    for i, _, payload, *_ in sorted(pages, key=lambda p: p[0]):
        payload = payload or b""
        to = first.setdefault(payload, i) if len(payload) >= least else i
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.add((str(i), len(payload), digest, "response" if to == i else "revisit", None if to == i else str(to)))
    return rows


@pytest.mark.parametrize("least", [0, 5])
def test_round_trip(spark, tmp_dir, least):
    captures = stored(spark, tmp_dir, min_revisit_bytes=least).cache()
    assert {tuple(r) for r in warc.capture_summary(captures).collect()} == expected(PAGES, least)
    rows = {r.request.fields["warc-concurrent-to"]: r for r in captures.collect()}
    whole = rows["<urn:capture:8:response>"]
    assert bytes(whole.response.payload) == PAGES[-1][2]
    assert whole.request.http_head.startswith("GET / HTTP/1.1\r\nHost: long.test")
    assert [m.record_id for m in whole.metadata] == ["<urn:capture:8:metadata>"]
    assert rows["<urn:capture:4:response>"].response.fields["warc-target-uri"] == "http://c.test/ WARC-Type: odd"


def test_each_record_is_a_gzip_member(spark, tmp_dir):
    stored(spark, tmp_dir, PAGES[:1])
    packed = open(glob.glob(os.path.join(tmp_dir, "*.warc.gz"))[0], "rb").read()
    assert packed.count(b"\x1f\x8b\x08") == 3
    assert [r[1] for r in warc.read_records(io.BytesIO(gzip.decompress(packed)))] == ["request", "response", "metadata"]


def test_no_captures(spark, tmp_dir):
    assert stored(spark, tmp_dir, []).count() == 0


def record(kind, name, *links, block=b"x", more=b""):
    head = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%s>\r\n" % (kind.encode(), name.encode())
    head += b"".join(b"warc-concurrent-to: <%s>\r\n" % link.encode() for link in links)
    return head + more + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n"


def test_links_in_either_direction(spark, tmp_dir):
    """An archive laid out by hand: links from the response, through a third record, several metadata, lone records."""
    path = os.path.join(tmp_dir, "made-up.warc")
    with open(path, "wb") as out:
        out.write(record("warcinfo", "info") + record("response", "r1", "q1", "m1") + record("request", "q1") + record("metadata", "m1")
                  + record("metadata", "m2", "r1", more=b"Folded: one\r\n  two\r\n") + record("request", "q2", "shared") + record("response", "r2", "shared")
                  + record("response", "r3") + record("request", "q4", "gone") + record("metadata", "m2", "r1", more=b"Folded: one\r\n  two\r\n"))
    found = {r.record_id: (r.request and r.request.record_id, [m.record_id for m in r.metadata or []]) for r in warc.assemble(warc.read_warc(spark, path)).collect()}
    assert found == {"<r1>": ("<q1>", ["<m1>", "<m2>"]), "<r2>": ("<q2>", []), "<r3>": (None, [])}
    folded = warc.read_warc(spark, path).filter("record_id = '<m2>'").first()
    assert folded.fields["folded"] == "one two"


def test_cut_archives_are_reported():
    with pytest.raises(ValueError, match="cut short"):
        list(warc.read_records(io.BytesIO(record("response", "r", block=b"whole")[:-7])))
    with pytest.raises(ValueError, match="no record"):
        list(warc.read_records(io.BytesIO(b"text\r\n")))
