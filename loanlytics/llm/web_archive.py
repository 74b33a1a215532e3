"""WARC archives of web pages, with a capture index that is searched before any range read.

Pages become WARC 1.1 records; a page whose payload another page also has is
stored as a revisit of that one, without the payload. The index lists every
capture under its reversed-host URL key (``com,example)/path``). Sorted lines
are compressed in blocks, and a sparse directory holds each block's first and
last key. A lookup finds the blocks in the directory by its ranges, searches
their lines by bisection and then reads only the records' own bytes.

Defined results: a null html is an empty payload; equal payloads, empty ones
included, are stored once, by the page with the largest id; rows that repeat
that id are all responses, and so is a page without id; a null URL has an
empty key; an empty table gives an archive without records. Other columns of
the input play no part.
"""

from __future__ import annotations

import base64
import bisect
import hashlib
import json
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlytics.llm.tables import read_corpus
from loanlytics.sources.workspace import job_path

# Ends each record; the text writer puts it after every row.
RECORD_END = "\r\n\r\n"

# Index lines in a compressed block.
BLOCK_LINES = 3000

CAPTURE = ("url_key string, page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
           "refers_to bigint, file string, start bigint, length bigint")


def url_key(url: str | None) -> str:
    """Sort key that keeps a host's pages, and a domain's hosts, together."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").lower()
    if not host:
        return (url or "").lower()
    path = parts.path or "/"
    return f"{','.join(reversed(host.split('.')))}){path}{'?' + parts.query if parts.query else ''}"


def base32_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def packed(text: Column) -> Column:
    """Compressed bytes of a text column, to take through a shuffle; whole pages shrink far more than Spark's own blocks."""
    @F.pandas_udf("binary")
    def compress(payloads: pd.Series) -> pd.Series:
        return payloads.map(zlib.compress)

    return compress(text.cast("binary"))


def unpacked(data: Column) -> Column:
    @F.pandas_udf("binary")
    def decompress(payloads: pd.Series) -> pd.Series:
        return payloads.map(zlib.decompress)

    return decompress(data).cast("string")


def _records(pages: DataFrame) -> DataFrame:
    """One WARC record per page as text, without its end mark."""
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload.cast("binary")).alias("sha1"))
    copies = pages.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where(
        "least < refers_to").select("sha1", "refers_to")
    # only ids and digests are shuffled by digest; pages meet the few revisits by their id
    revisits = pages.select("page_id", "sha1").join(copies, "sha1").where("page_id < refers_to").distinct()
    typed = pages.withColumn("payload", packed(F.col("payload"))).join(revisits, ["page_id", "sha1"], "left").withColumn(
        "payload", unpacked(F.col("payload")))

    @F.pandas_udf("string")
    def base32(digests: pd.Series) -> pd.Series:
        return digests.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())

    def lines(*parts: Column | str) -> Column:
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    is_revisit = F.col("refers_to").isNotNull()
    block = lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
                  F.octet_length("payload").cast("string"), "\r\n\r\n", F.when(is_revisit, "").otherwise(F.col("payload")))
    # a URL is one header line, whatever characters it came with
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    page = F.coalesce(F.col("page_id").cast("string"), F.lit("none"))
    return typed.select(url.alias("url"), page.alias("page"), "refers_to", is_revisit.alias("is_revisit"),
                        base32("sha1").alias("digest"), block.alias("block")).select(lines(
        "WARC/1.1\r\nWARC-Type: ", F.when(F.col("is_revisit"), "revisit").otherwise("response"),
        "\r\nWARC-Record-ID: <urn:page:", F.col("page"), ">\r\nWARC-Date: 1970-01-01T00:00:00Z\r\nWARC-Target-URI: ",
        F.col("url"), "\r\nWARC-Payload-Digest: sha1:", F.col("digest"),
        F.when(F.col("is_revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))).otherwise(""),
        "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
        F.octet_length("block").cast("string"), "\r\n\r\n", F.col("block")).alias("value"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) as WARC files, one per task, replacing the archive at ``path``."""
    _records(pages).write.mode("overwrite").option("lineSep", RECORD_END).text(path)


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], int, int]:
    """(headers, start of the block, end of the block) of the record that starts at ``start``."""
    head = data.index(b"\r\n\r\n", start)
    lines = data[start:head].decode().split("\r\n")
    if lines[0] != "WARC/1.1":
        raise ValueError(f"no WARC record at byte {start}")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    return headers, head + 4, head + 4 + int(headers["Content-Length"])


def _captures(file: str, data: bytes) -> Iterator[tuple]:
    """Index entries of an archive file; every stored payload is checked against its digest."""
    at = 0
    while at < len(data):
        headers, block, end = parse_record(data, at)
        body = data.index(b"\r\n\r\n", block) + 4
        size = int(re.search(rb"Content-Length: (\d+)", data[block:body])[1])
        digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
        if kind == "response" and (end - body != size or base32_digest(data[body:end]) != digest):
            raise ValueError(f"damaged record at byte {at} of {file}")
        page, refers_to = (re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, "")) for name in
                           ("WARC-Record-ID", "WARC-Refers-To"))
        yield (url_key(headers["WARC-Target-URI"]), page and int(page[1]), size, digest, kind,
               refers_to and int(refers_to[1]), file, at, end - at)
        at = end + len(RECORD_END)


def write_index(spark: SparkSession, archive: str, path: str) -> None:
    """Read the archive and write its capture index: (first_key, last_key, n_lines, lines)."""
    names = [x.split()[0] for x in CAPTURE.split(", ")]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                found = pd.DataFrame(_captures(file, data), columns=names)
                yield found.astype({"page_id": "Int64", "refers_to": "Int64"})

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[tuple[str, str]] = []

        def block(lines: list[tuple[str, str]]) -> pd.DataFrame:
            text = "\n".join(line for _, line in lines)
            return pd.DataFrame([(lines[0][0], lines[-1][0], len(lines), zlib.compress(text.encode()))],
                                columns=["first_key", "last_key", "n_lines", "lines"])

        for batch in batches:
            waiting += zip(batch["url_key"], batch["line"])
            while len(waiting) >= BLOCK_LINES:
                yield block(waiting[:BLOCK_LINES])
                waiting = waiting[BLOCK_LINES:]
        if waiting:
            yield block(waiting)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(archive).select("path", "content")
    captures = files.mapInPandas(scan, CAPTURE)
    order = ["url_key", "file", "start"]
    lines = captures.select(*order, F.to_json(F.struct(*names)).alias("line"))
    lines.repartitionByRange(*order).sortWithinPartitions(*order).select("url_key", "line").mapInPandas(
        compress, "first_key string, last_key string, n_lines bigint, lines binary").write.mode("overwrite").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index, one row each."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["lines"]:
                yield pd.DataFrame({"line": zlib.decompress(data).decode().split("\n")})

    lines = spark.read.parquet(path).select("lines").mapInPandas(expand, "line string")
    return lines.select(F.from_json("line", CAPTURE).alias("capture")).select("capture.*")


def find_captures(spark: SparkSession, index: str, url: str) -> Iterator[dict]:
    """Index entries of one URL, read from the only blocks whose key range holds it."""
    key = url_key(url)
    blocks = spark.read.parquet(index).where((F.col("first_key") <= key) & (F.col("last_key") >= key))
    for row in blocks.select("lines").toLocalIterator():
        lines = [json.loads(line) for line in zlib.decompress(bytes(row["lines"])).decode().split("\n")]
        at = bisect.bisect_left(lines, key, key=lambda x: x["url_key"])
        while at < len(lines) and lines[at]["url_key"] == key:
            yield lines[at]
            at += 1


def read_record(spark: SparkSession, capture: dict) -> bytes:
    """A record's own bytes, by a range read from any file system that Spark can reach."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(capture["file"])
    stream = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(path)
    try:
        stream.seek(capture["start"])
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, capture["length"]))
    finally:
        stream.close()


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then return every capture that the index lists."""
    archive = job_path(spark, data_dir, "web_archive", "warc")
    index = job_path(spark, data_dir, "web_archive", "index")
    write_archive(read_corpus(spark, data_dir, "pages"), archive)
    write_index(spark, archive, index)
    return read_index(spark, index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "file", "start", "length")
