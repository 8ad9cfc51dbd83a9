"""WARC archives: writing pages as records, and reading whole payloads back."""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT_BYTES = 16 * 1024  # longer blocks are split into continuation records
CHUNK_BYTES = 4 * 1024  # size of the chunks in which a body is framed
FILE_RECORDS = 2000  # so that a file stays small enough for one task
BATCH_BYTES = 16 << 20
REVISIT_BYTES = 100  # shorter payloads are stored each time
CHUNKED = re.compile(rb"^transfer-encoding:[^\r\n]*\bchunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE)
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SEGMENT = "record_id string, type string, refers_to string, origin_id string, segment long, total_length long, block binary"


def chunked(body: bytes) -> bytes:
    """``body`` in chunked transfer framing."""
    parts = [body[i: i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response block without its transfer framing.

    None if the framing is broken or cut short.
    """
    head, _, body = block.partition(b"\r\n\r\n")
    if not CHUNKED.search(head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0 or end + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[end + 2: end + 2 + size])
        at = end + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_records(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> list[bytes]:
    """The WARC records of one page: a revisit, or a response in segments."""
    uri = " ".join((uri or "").split()) or None
    common = {"WARC-Record-ID": f"<{record_id}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri,
              "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha256:{digest}"}
    if refers_to:
        return [_record({"WARC-Type": "revisit", **common, "WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": PROFILE}, b"")]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i: i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **common}, block)]
    records = [_record({"WARC-Type": "response", **common, "WARC-Segment-Number": 1}, parts[0])]
    for n, part in enumerate(parts[1:], 2):
        records.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{n}>", "WARC-Date": common["WARC-Date"],
                                "WARC-Target-URI": uri, "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": n,
                                "WARC-Segment-Total-Length": len(block) if n == len(parts) else None}, part))
    return records


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``page_id, url, html`` as compressed WARC files into ``folder``.

    Each row becomes one record with the id ``urn:page:<page_id>:<number>``.
    Of equal payloads of at least ``REVISIT_BYTES`` the one with the smallest
    page_id is stored and the others refer to it; of repeated page_ids, the
    first row. A NULL html is empty, and a NULL page_id the largest.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*(batch[c] for c in ("record_id", "url", "html", "digest", "refers_to"))):
                found = page_records(*(v.as_py() for v in row))
                out += [r[:-1] for r in found]  # the writer ends each row with the last line feed
                size += sum(map(len, found))
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.struct(F.col("page_id").isNull(), "page_id", F.monotonically_increasing_id().alias("number")).alias("id"),
                        F.col("url").cast("string").alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"))
    first = rows.where(F.octet_length("html") >= REVISIT_BYTES).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")) \
        .where("n > 1").drop("n")
    name = lambda i: F.concat_ws(":", F.lit("urn:page"), F.coalesce(i["page_id"].cast("string"), F.lit("")), i["number"])
    rows.join(first, "digest", "left").select(
        name(F.col("id")).alias("record_id"), "url", "html", "digest", F.when(F.col("first") != F.col("id"), name(F.col("first"))).alias("refers_to")) \
        .mapInArrow(records, "record binary").select(F.col("record").cast("string")) \
        .write.option("lineSep", "\n").option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def parse_records(data: bytes) -> Iterator[tuple]:
    """``record_id, type, refers_to, origin_id, segment, total_length, block``
    of each record of an archive. A record that is cut short ends the file."""
    at, bare = 0, lambda v: v.strip("<>") if v else None
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        size = int(head.get("content-length", 0))
        if end + 4 + size > len(data):
            return
        number = lambda k: int(head[k]) if head.get(k) else None
        record, segment = bare(head.get("warc-record-id")), number("warc-segment-number")
        yield (record, head.get("warc-type"), bare(head.get("warc-refers-to")), bare(head.get("warc-segment-origin-id")) or record,
               segment, number("warc-segment-total-length"), data[end + 4: end + 4 + size])
        at = end + 8 + size


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, type, refers_to, payload`` of the whole records in ``folder``.

    Continuation records are grouped by the record they go on from, put in
    order of their segment number and joined; only split records take part in
    that shuffle. A record with a missing or repeated segment, another length
    than its last segment states, or broken framing has a NULL payload.
    """
    types = [pa.string()] * 4 + [pa.int64()] * 2 + [pa.binary()]
    names = [c.split()[0] for c in SEGMENT.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch], split: bool) -> Iterator[pa.RecordBatch]:
        """The records that are segments of a longer one, or those that are whole."""
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                data = content.as_py()
                for row in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    if split == (row[4] is None):
                        continue
                    rows.append(row if split else (*row[:6], payload_of(row[6])))
                    size += len(row[6])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for parts, total in zip(batch["parts"], batch["total_length"].to_pylist()):
                parts = parts.as_py()
                block = b"".join(p["block"] for p in parts)
                whole = [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and len(block) == total
                payloads.append(payload_of(block) if whole else None)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in ("record_id", "type", "refers_to")), pa.array(payloads, pa.binary())],
                                             names=["record_id", "type", "refers_to", "payload"])

    found = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    split = found.mapInArrow(partial(parse, split=True), SEGMENT).groupBy("origin_id").agg(
        F.max(F.when(F.col("segment") == 1, F.col("type"))).alias("type"), F.max("refers_to").alias("refers_to"), F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts")).withColumnRenamed("origin_id", "record_id")
    joined = split.mapInArrow(join, "record_id string, type string, refers_to string, payload binary")
    whole = found.mapInArrow(partial(parse, split=False), SEGMENT)
    return whole.select("record_id", "type", "refers_to", F.col("block").alias("payload")).union(joined)
