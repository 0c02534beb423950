import gzip
import hashlib

from lokerflow.config import fresh_path
from lokerflow.llm import warc

LONG = "<p>é</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n" * 9


def archived(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string")
    path, archive = warc.deduplicated_archive(pages)
    return warc.read_archive(spark, path, archive)


def test_round_trip_with_revisits(spark):
    bodies = {1: LONG, 2: "short", 3: LONG, 4: "short", 5: None, 6: LONG + "\r\n", 7: LONG + "\r\n\r\n", 8: "\n" * 120,
              9: "", 10: "x" * 3_000_000, 11: LONG + "\r"}
    rows = [(i, f"http://example.org/{i} a\nb", body, "mine") for i, body in bodies.items()]
    found = {r["page_id"]: r for r in archived(spark, rows).collect()}
    assert found.keys() == bodies.keys()
    for i, body in bodies.items():
        data = (body or "").encode()
        r = found[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if i == 3 else ("response", None))
        assert bytes(r["payload"]) == (b"" if i == 3 else data)
        assert r["url"] == f"http://example.org/{i}%20a%0Ab"


def test_pages_without_number_and_repeated_rows(spark):
    rows = [(None, None, LONG, None), (4, "u", LONG, None), (4, "u", LONG, None), (None, None, "y" * 200, None),
            (None, None, "y" * 200, None)]
    found = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"]) for r in archived(spark, rows).collect())
    assert found == [(0, "response", None), (0, "response", None), (0, "revisit", 4), (4, "response", None), (4, "response", None)]
    assert archived(spark, []).isEmpty()


def test_records_have_the_standard_layout(spark):
    pages = spark.createDataFrame([(1, "http://example.org/", "héllo")], "page_id long, url string, html string")
    path = fresh_path(spark, "layout")
    warc.archive_pages(pages, path)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    record = b"".join(gzip.decompress(bytes(r["content"])) for r in files.collect())
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\n") and fields[b"WARC-Type"] == b"response"
    assert block[int(fields[b"Content-Length"]):] == b"\r\n\r\n"


PICTURE = b"\x89PNG\r\n\x1a\n\xff\xfe\x00" * 20


def record(kind, name, block, content_type="application/http; msgtype=response", **fields):
    lines = [b"WARC/1.0", b"WARC-Type: " + kind, b"WARC-Record-ID: <urn:uuid:" + name + b">",
             b"WARC-Date: 2020-02-03T04:05:06Z", b"Content-Type: " + content_type.encode()]
    lines += [k.replace("_", "-").encode() + b": " + v for k, v in fields.items()]
    return b"\r\n".join([*lines, b"content-length: %d" % len(block), b"", block, b"", b""])


def test_archive_of_other_origin_keeps_its_revisits(spark, tmp_path):
    # A small archive written by hand for this test.
    head, other = b"HTTP/1.0 200 Fine\r\nServer: x\r\nContent-Type: image/png\r\n\r\n", b"HTTP/1.1 200 OK\r\n\r\n"
    inner = b"text\r\n\r\n" + record(b"response", b"inner", other + b"not a record") + b"end"
    records = [
        record(b"warcinfo", b"info", b"software: hand", "application/warc-fields"),
        record(b"response", b"b", head + PICTURE, WARC_Payload_Digest=b"sha1:PICTURE", WARC_Target_URI=b"http://example.org/b"),
        record(b"response", b"a", other + PICTURE),
        record(b"response", b"c", other + inner),
        record(b"revisit", b"d", head, WARC_Refers_To=b"<urn:uuid:b>"),
        record(b"revisit", b"e", b"", WARC_Payload_Digest=b"sha1:PICTURE"),
        record(b"revisit", b"f", head, WARC_Refers_To=b"<urn:uuid:gone>", WARC_Payload_Digest=b"sha1:GONE"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "first.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "in" / "second.warc").write_bytes(record(b"response", b"g", other + b"short"))
    read = {r["page_id"][9:]: r for r in warc.read_records(spark, str(tmp_path / "in")).collect()}
    assert {k: bytes(r["payload"]) for k, r in read.items()} == {
        "info": b"software: hand", "a": PICTURE, "b": PICTURE, "c": inner, "d": b"", "e": b"", "f": b"", "g": b"short"}

    found = {r["page_id"][9:]: r for r in warc.read_records(spark, warc.deduplicate_archive(spark, str(tmp_path / "in"))).collect()}
    picture, holder = "sha256:" + hashlib.sha256(PICTURE).hexdigest(), "urn:uuid:a"
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        "info": ("warcinfo", None), "a": ("response", None), "b": ("revisit", holder), "c": ("response", None),
        "d": ("revisit", holder), "e": ("revisit", holder), "f": ("revisit", "urn:uuid:gone"), "g": ("response", None)}
    assert [found[k]["stated_digest"] for k in "abdef"] == [picture] * 4 + ["sha1:GONE"]
    assert bytes(found["a"]["payload"]) == PICTURE and bytes(found["c"]["payload"]) == inner
    assert bytes(found["b"]["http_head"]) == head and found["b"]["url"] == "http://example.org/b"
    assert {r["date"] for r in found.values()} == {"2020-02-03T04:05:06Z"}
