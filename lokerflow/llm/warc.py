"""WARC archives of web pages, with repeated payloads stored once as revisits.

Archives are written and read with Spark's text format: a record's closing
blank lines are the separator between two texts.  Every record starts with a
warcinfo reference that is drawn anew for each archive, so no payload can be
mistaken for the start of a record.

Archives of other origin are read by the lengths in their record heads, and
written anew with their own revisits kept.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import fresh_path
from .storage import stored

BREAK = "\r\n"
BLANK = BREAK + BREAK
HTTP_HEAD = BREAK.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8"]) + BLANK
# Payloads below this many bytes are cheaper to repeat than to refer to.
LEAST_SHARED = 100
RECORDS_SCHEMA = ("page_id string, url string, date string, content_type string, record_type string, refers_to string, "
                  "stated_digest string, http_head binary, payload binary")

_START = (BLANK + "WARC/").encode()


def _start(archive: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{archive}>{BREAK}"


def _uri(records: DataFrame, name: str) -> Column:
    """A record's identifier: a text as it is, or a page number; the empty one for NULL."""
    start = "<" if dict(records.dtypes)[name] == "string" else "<urn:page:"
    return F.concat(F.lit(start), F.coalesce(F.col(name).cast("string"), F.lit("")), F.lit(">"))


def write_archive(records: DataFrame, path: str) -> str:
    """Write response and revisit records to compressed archives; returns the archive's identifier.

    ``records`` has ``page_id``, ``url``, ``payload`` (string), ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.  Revisits go without
    their payload.  Control characters and blanks in a URL are percent-encoded.
    The columns ``http_head``, ``content_type`` and ``date`` may give what
    otherwise is the same for all records.  Digests are SHA-256 unless they
    name another algorithm before a colon.
    """
    def given(name: str, default: str) -> Column:
        return F.coalesce(F.col(name), F.lit(default)) if name in records.columns else F.lit(default)

    archive = str(uuid.uuid4())
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("record_type") == "revisit"
    block = F.concat(given("http_head", HTTP_HEAD), F.when(revisit, "").otherwise(F.col("payload")))
    url = F.col("url")
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    fields = {
        "WARC-Type": F.col("record_type"),
        "WARC-Record-ID": _uri(records, "page_id"),
        "WARC-Date": given("date", now),
        "WARC-Target-URI": F.when(F.col("url").rlike(r"[\x00-\x20\x7F]"), url).otherwise(F.col("url")),
        "WARC-Payload-Digest": F.concat(
            F.when(F.contains("payload_digest", F.lit(":")), "").otherwise("sha256:"), F.col("payload_digest")),
        "X-Payload-Length": F.col("payload_bytes").cast("string"),
        "WARC-Refers-To": F.when(revisit, _uri(records, "refers_to")),
        "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        "Content-Type": given("content_type", "application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit(BREAK)) for name, value in fields.items()]
    record = F.concat(F.lit(_start(archive)), *[F.coalesce(x, F.lit("")) for x in lines], F.lit(BREAK), block)
    records.select(record.alias("value")).write.option("lineSep", BLANK).option("compression", "gzip").text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive: header fields, and the whole ``payload`` as bytes."""
    lines = spark.read.option("lineSep", BLANK + _start(archive)).text(path)
    head = F.substring_index("value", BLANK, 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("head", f"(?m)^{name}: ?([^\\r\\n]*)", 1), F.lit(""))

    body = F.octet_length("head") + len(BLANK) + len(HTTP_HEAD)
    size = field("Content-Length").cast("int") - len(HTTP_HEAD)
    rows = lines.where("value <> ''").select(head.alias("head"), F.col("value").cast("binary").alias("bytes"))
    page = [F.nullif(F.regexp_extract(field(f), "<urn:page:(.*)>", 1), F.lit("")).cast("long")
            for f in ("WARC-Record-ID", "WARC-Refers-To")]
    return rows.select(
        page[0].alias("page_id"), field("WARC-Target-URI").alias("url"),
        F.substring("bytes", body + 1, size).alias("payload"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), page[1].alias("refers_to"))


def archive_pages(pages: DataFrame, path: str) -> str:
    """Write one response record for every page; NULL html is an empty payload."""
    html = F.coalesce("html", F.lit(""))
    return write_archive(pages.select(
        "page_id", "url", html.alias("payload"), F.octet_length(html).cast("long").alias("payload_bytes"),
        F.sha2(html, 256).alias("payload_digest"), F.lit("response").alias("record_type"),
        F.lit(None).cast("long").alias("refers_to")), path)


def resolve_revisits(records: DataFrame, least_bytes: int = LEAST_SHARED) -> DataFrame:
    """Mark every repeated payload as a revisit of the record with the smallest page number.

    Only headers are shuffled, by digest; the digests that occur more than once
    are then joined to the records.  Records without a page number revisit
    numbered ones and are never referred to.
    """
    sums = records.select("page_id", F.octet_length("payload").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = (sums.where(F.col("size") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
             .where("copies > 1 and first is not null").select("digest", "first"))
    rows = records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "payload_bytes", F.octet_length("payload").cast("long"))
    found = rows.join(stored(first, "repeated-payloads"), F.col("payload_digest") == F.col("digest"), "left")
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    return (found.withColumn("record_type", F.when(again, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(again, F.col("first"))).drop("digest", "first"))


def deduplicated_archive(pages: DataFrame, least_bytes: int = LEAST_SHARED) -> tuple[str, str]:
    """Archive the pages, read the archive back, and write it anew with revisits; returns path and identifier."""
    spark = pages.sparkSession
    raw, final = fresh_path(spark, "warc-raw"), fresh_path(spark, "warc")
    records = read_archive(spark, raw, archive_pages(pages, raw))
    resolved = resolve_revisits(records, least_bytes)
    return final, write_archive(resolved.withColumn("payload", F.col("payload").cast("string")), final)


def _fields(data: bytes) -> tuple[dict[str, str], int]:
    """Header fields of a record by lower-case name, and where its block starts."""
    end = data.find(BLANK.encode())
    head = data[:end if end >= 0 else len(data)].decode("utf-8", "replace")
    pairs = [line.partition(":") for line in re.sub(r"\r\n[ \t]+", " ", head).split(BREAK)[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in pairs}, len(data) if end < 0 else end + len(BLANK)


def _length(fields: dict[str, str]) -> int:
    stated = fields.get("content-length", "")
    return int(stated) if stated.isdecimal() else 0


def _parsed(data: bytes) -> dict:
    fields, start = _fields(data)
    block, http_head = data[start:start + _length(fields)], b""
    if fields.get("content-type", "").lower().startswith("application/http"):
        head, blank, block = block.partition(BLANK.encode())
        http_head = head + blank
    identifiers = [(fields.get(name) or "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to")]
    return {"page_id": identifiers[0], "url": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "content_type": fields.get("content-type"), "record_type": fields.get("warc-type"),
            "refers_to": identifiers[1], "stated_digest": fields.get("warc-payload-digest"),
            "http_head": http_head, "payload": block}


def _joined_records(batches):
    """Records from the texts between possible starts; a start inside a payload is part of it."""
    schema = pa.schema([(name, pa.binary() if kind == "binary" else pa.string())
                        for name, kind in (field.split() for field in RECORDS_SCHEMA.split(", "))])
    parts, missing, file = [], 0, None
    for batch in batches:
        rows = []
        for path, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if missing > 0 and path == file:
                parts += [_START, data]
                missing -= len(_START) + len(data)
                continue
            if parts:
                rows.append(_parsed(b"".join(parts)))
            fields, start = _fields(data)
            parts, missing, file = [data], start + _length(fields) - len(data), path
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
    if parts:
        yield pa.RecordBatch.from_pylist([_parsed(b"".join(parts))], schema=schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of any standard archives, compressed or not, with their HTTP heads and payloads as bytes.

    ``page_id`` is the record's identifier as text.  A compressed file is read
    by one task, record by record.  Large uncompressed files are split; there, a
    payload that itself holds an archive can be misread where a split starts in
    it, so compress such files.  The payload of a file that breaks off is what
    there is of it.
    """
    texts = spark.read.option("lineSep", _START.decode()).text(path).where("value <> ''")
    return texts.select("_metadata.file_path", F.col("value").cast("binary")).mapInArrow(_joined_records, RECORDS_SCHEMA)


def deduplicate_archive(spark: SparkSession, path: str, least_bytes: int = LEAST_SHARED) -> str:
    """Write the archives in ``path`` anew, repeated payloads once; returns the new path.

    Revisits that the archives hold already stay revisits.  They are joined to
    their originals by identifier, or else by the stated digest, and refer to the
    record that now holds the payload.  A revisit whose original is not there
    keeps what it says.  Records other than responses and revisits are copied.
    """
    records = stored(read_records(spark, path), "warc-records")
    kind = F.coalesce("record_type", F.lit(""))
    responses = resolve_revisits(records.where(kind == "response"), least_bytes)
    held = F.struct("payload_digest", "payload_bytes", F.coalesce("refers_to", "page_id").alias("holder"))
    originals = stored(responses.select("page_id", "stated_digest", held.alias("held")), "warc-originals")
    by_id, by_digest = (originals.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(f"__{key}"))
                        .agg(F.min("held").alias(f"__by_{key}")) for key in ("page_id", "stated_digest"))
    found = F.coalesce("__by_page_id", "__by_stated_digest")
    revisits = (records.where(kind == "revisit")
                .join(by_id, F.col("refers_to") == F.col("__page_id"), "left")
                .join(by_digest, F.col("stated_digest") == F.col("__stated_digest"), "left")
                .withColumn("payload_digest", F.coalesce(found["payload_digest"], "stated_digest"))
                .withColumn("payload_bytes", found["payload_bytes"])
                .withColumn("refers_to", F.coalesce(found["holder"], "refers_to")))
    others = records.where(~kind.isin("response", "revisit")).withColumn(
        "payload_digest", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("long"))
    every = responses.unionByName(revisits.select(responses.columns)).unionByName(others.select(responses.columns))
    final = fresh_path(spark, "warc")
    write_archive(every.withColumns({c: F.col(c).cast("string") for c in ("payload", "http_head")}), final)
    return final
