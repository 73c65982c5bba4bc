"""Archives as other tools write them, made up for the test."""

import gzip

from gridwell.llm.warc import chunked, read_archives


def record(kind, name, block, **fields):
    lines = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:" + name + b">", b"Content-Length: %d" % len(block)]
    lines += [k.replace("_", "-").encode() + b": " + v for k, v in fields.items()]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def page(payload):
    return b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)


def read(spark, path, *records):
    path.mkdir()
    (path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    return {r.url: r for r in read_archives(spark, str(path)).collect()}


def test_one_gzip_member_for_each_record(spark, tmp_path):
    records = [record(b"warcinfo", b"info", b"software: x")] + [
        record(b"response", b"%d" % i, page(b"text %d" % i), WARC_Target_URI=b"http://a/%d" % i) for i in range(50)]
    got = read(spark, tmp_path / "w", *records)
    assert {u: bytes(r.payload) for u, r in got.items()} == {f"http://a/{i}": b"text %d" % i for i in range(50)}
    assert all(r.whole and r.record_type == "response" for r in got.values())


def test_damaged_records_are_marked(spark, tmp_path):
    block = page(b"a long text " * 9)

    def segments(url, total, *numbers):
        cut = [block[:40], block[40:80], block[80:]]
        name = url.encode()
        for n in numbers:
            more = {"WARC_Segment_Number": b"%d" % n} | ({"WARC_Segment_Total_Length": b"%d" % total} if n == 3 else {})
            yield record(b"response", name, cut[0], WARC_Target_URI=name, **more) if n == 1 else record(
                b"continuation", name + b"-%d" % n, cut[n - 1], WARC_Segment_Origin_ID=b"<urn:" + name + b">", **more)

    got = read(spark, tmp_path / "w", *segments("whole", len(block), 3, 1, 2), *segments("gap", len(block), 1, 3),
               *segments("length", len(block) + 1, 1, 2, 3), *segments("headless", len(block), 2, 3),
               record(b"response", b"cut", block[:-20], WARC_Target_URI=b"cut"))
    assert bytes(got["whole"].payload) == b"a long text " * 9
    assert {u: (r.whole, r.record_type) for u, r in got.items()} == {
        "whole": (True, "response"), "gap": (False, "response"), "length": (False, "response"), None: (False, "response"),
        "cut": (False, "response")}
