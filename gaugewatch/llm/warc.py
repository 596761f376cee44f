"""WARC archives in which repeated payloads are stored once.

``resolve_revisits`` compares headers only: payload digests are shuffled, and each
record whose payload another record with a smaller id also has becomes a revisit
of it.  ``write_archives`` writes the records with fresh headers; a revisit keeps
its HTTP header and names the original instead of repeating the payload.  Spark's
text writer does the writing, so the archives can go to any store Spark reaches;
files are gzipped and hold a bounded number of records.

Defined results: a null payload is empty, a null address becomes the record's own
id; payloads below ``min_bytes`` are always stored.  Each row gives one record, also
where rows share an id; a record never revisits one of its own id.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 5_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """The bare upper-case base32 SHA-1, eight letters for each 40 bits."""
    digest = F.sha1(payload)
    letters = []
    for part in range(4):
        bits = F.conv(F.substring(digest, 1 + 10 * part, 10), 16, 10).cast("long")
        for k in range(8):
            letters.append(F.substring(F.lit(_BASE32), (F.shiftright(bits, 35 - 5 * k).bitwiseAND(31) + 1).cast("int"), F.lit(1)))
    return F.concat(*letters)


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Headers (``record_id``, ``uri``, ``payload_bytes``, ``payload_digest``) with the record each one revisits."""
    original = F.min(F.struct(F.col("record_id").alias("refers_to"), F.col("uri").alias("refers_to_uri")))
    originals = (
        records.where(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest", "payload_bytes")
        .agg(original.alias("original"))
        .select("payload_digest", "payload_bytes", "original.*")
    )
    found = records.join(originals, ["payload_digest", "payload_bytes"], "left")
    revisit = F.col("refers_to") != F.col("record_id")
    return found.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.when(revisit, F.col("refers_to")).alias("refers_to"),
        F.when(revisit, F.col("refers_to_uri")).alias("refers_to_uri"),
    )


def _line(name: str, *value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 0) -> None:
    """Write rows of ``record_id``, ``uri``, ``payload`` as WARC records; ``date`` is their WARC-Date."""
    urn = lambda c: F.concat(F.lit("<urn:x-record:"), c.cast("string"), F.lit(">"))
    payload = F.coalesce(F.col("payload"), F.lit(""))
    rows = pages.select(
        "record_id",
        F.coalesce(F.regexp_replace("uri", r"[\s\p{Cntrl}]", "%20"), F.concat(F.lit("urn:x-record:"), F.col("record_id").cast("string"))).alias("uri"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    )
    resolved = resolve_revisits(rows.drop("payload"), min_bytes).distinct()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _line("Content-Length", F.col("payload_bytes").cast("string")), F.lit("\r\n"))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn(F.col("record_id"))),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Payload-Digest", F.lit("sha1:"), F.col("payload_digest")),
        F.when(
            revisit,
            F.concat(
                _line("WARC-Profile", F.lit(_PROFILE)),
                _line("WARC-Refers-To", urn(F.col("refers_to"))),
                _line("WARC-Refers-To-Target-URI", F.col("refers_to_uri")),
                _line("WARC-Refers-To-Date", F.lit(date)),
            ),
        ).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"),
        block,
    )
    # A record ends with two line breaks, which the text writer puts after each row.
    (
        rows.join(resolved, ["record_id", "payload_digest", "payload_bytes"])
        .select(record.alias("value"))
        .write.option("lineSep", "\r\n\r\n")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", "gzip")
        .text(path)
    )


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while line := lines.readline().strip():
        name, _, value = line.decode().partition(": ")
        fields[name] = value
    return fields


def parse_records(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive in order, with the HTTP header's and the record's fields."""
    while version := archive.readline():
        if not version.strip():
            continue
        fields = _fields(archive)
        block = io.BytesIO(archive.read(int(fields["Content-Length"])))
        block.readline()
        http = _fields(block)
        number = lambda urn: int(urn[len("<urn:x-record:") : -1])
        yield {
            "record_id": number(fields["WARC-Record-ID"]),
            "record_type": fields["WARC-Type"],
            "uri": fields["WARC-Target-URI"],
            "payload_bytes": int(http["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "refers_to": number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None,
            "payload": block.read().decode() if fields["WARC-Type"] == "response" else None,
        }


_RECORD = "record_id long, record_type string, uri string, payload_bytes long, payload_digest string, refers_to long, payload string"
_COLUMNS = [c.split()[0] for c in _RECORD.split(", ")]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``; a revisit has no payload of its own."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                rows = []
                for record in parse_records(gzip.GzipFile(fileobj=io.BytesIO(content))):
                    rows.append(record)
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=_COLUMNS).astype({"refers_to": "Int64"})
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=_COLUMNS).astype({"refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(parse, _RECORD)
