"""ARC files of both versions to WARC and back."""

import base64
import gzip
import hashlib

import pytest

from tidemark.llm.web_archives import convert_archives, parse_arc, read_archives, timestamp

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, records):
    about = f"{version} 0 test\n{FIELDS[version]}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n" % len(about) + about + b"\n"
    for url, source, payload in records:
        block = b"HTTP/1.0 200 OK\r\nX-Source-ID: %d\r\n\r\n" % source + payload if source is not None else payload
        extra = "200 - - 0 x " if version == 2 else ""
        out += f"{url} 192.0.2.7 20010203040506 text/html {extra}{len(block)}\n".encode() + block + b"\n"
    return out


def test_round_trip(spark, tmp_path):
    payloads = {1: b"<p>\r\n\r\nWARC/1.1\n</p>", 2: "é".encode() * 9, 3: b"", 4: b"\xff\x00\x1f\x8b", 5: b"x" * 3_000_000, 6: b"", 7: "é".encode() * 9}
    folder = tmp_path / "arc"
    folder.mkdir()
    record = lambda i: (f"http://a.test/{i} b", i, payloads[i])
    (folder / "a.arc").write_bytes(arc(1, [record(i) for i in (7, 6, 5)] + [("dns:a.test", None, b"10.0.0.1")]))
    (folder / "b.arc.gz").write_bytes(gzip.compress(arc(2, [record(1), record(2)])) + gzip.compress(b"\n"))
    (folder / "c.arc").write_bytes(arc(2, [record(3), record(4)]))
    (folder / "d.arc").write_bytes(arc(1, []))
    convert_archives(spark, str(folder), str(tmp_path / "warc"), file_bytes=64)
    got = read_archives(spark, str(tmp_path / "warc"), with_payload=True).collect()
    by_id = {r.source_id: r for r in got}
    assert len(got) == 8 and by_id.pop(None).record_type == "resource"
    for i, r in by_id.items():
        assert (r.payload_bytes, r.url, r.date) == (len(payloads[i]), f"http://a.test/{i} b", "2001-02-03T04:05:06Z")
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payloads[i]).digest()).decode()
        first = {6: 3, 7: 2}.get(i)
        assert (r.record_type, r.refers_to_source_id) == (("revisit", first) if first else ("response", None))
        assert r.refers_to == (by_id[first].record_id if first else None) and bytes(r.payload) == (b"" if first else payloads[i])


def test_files_are_bounded_by_bytes(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, [(f"http://a.test/{i}", i % 50, b"%d" % i * 30_000) for i in range(60)]))
    convert_archives(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"), file_bytes=1_600_000)
    sizes = [len(gzip.decompress(f.read_bytes())) for f in (tmp_path / "warc").glob("*.gz")]
    assert len(sizes) > 1 and max(sizes) <= 1_600_100
    assert sorted(r.source_id for r in read_archives(spark, str(tmp_path / "warc")).collect()) == sorted(i % 50 for i in range(60))


def test_small_payloads_stay_whole(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(arc(1, [("u", 1, b"ab"), ("u", 2, b"ab"), ("u", 3, b"abc"), ("u", 4, b"abc")]))
    convert_archives(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"), least_revisit=3)
    assert sorted((r.source_id, r.record_type) for r in read_archives(spark, str(tmp_path / "warc")).collect()) == [
        (1, "response"), (2, "response"), (3, "response"), (4, "revisit")]


def test_broken_files_are_refused():
    for data in (b"http://a 1 2 3 4\n", arc(1, [("u", 1, b"abc")])[:-3], b"filedesc://x 0 0 text/plain 2\n9 "):
        with pytest.raises(ValueError):
            list(parse_arc(data))
    assert timestamp("2001") == "2001-01-01T00:00:00Z"
