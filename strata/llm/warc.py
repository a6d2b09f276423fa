"""Web archives in the WARC format: writing pages as records, and reading records back from their segments.

Archives are gzip files written and read through Spark's text source, with the blank lines that end a record as the
line separator, so they work on any filesystem and no file is held in memory whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tasks import map_batches
from strata.session import materialize, remove_copy

RECORD_END = "\r\n\r\n"
NEXT_RECORD = f"{RECORD_END}WARC/1."
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32768
# Payloads below this size are always stored: a reference to an earlier record would save nothing.
REVISIT_BYTES = 100
PARTS = ("type string, id string, page_id bigint, url string, refers_to bigint, refers_to_id string, segment int, "
         "origin string, total bigint, block binary")


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in {**fields, "Content-Length": len(block)}.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write a record for each row of ``pages`` to a new folder ``path``.

    The payload is the page in UTF-8, NULL as empty, in chunked transfer framing. Of equal payloads of at least 100
    bytes, the row with the smallest id (NULL last, then the first of repeated rows) becomes a ``response`` and the
    others become ``revisit`` records that refer to it. Blocks over ``segment_bytes`` continue in further records.
    An empty table writes an archive without records.
    """
    payload = F.coalesce(F.col(f"`{html_col}`"), F.lit("")).cast("binary")
    stored = materialize(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(f"`{id_col}`").cast("bigint").alias("page_id"),
        F.col(f"`{url_col}`").alias("url"), payload.alias("payload"), F.sha2(payload, 256).alias("digest")), compression="zstd")
    first = (stored.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "row")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select(F.col("digest").alias("of"), "first.page_id", "first.row"))
    first = first.select("of", F.col("page_id").alias("refers_to"), F.col("row").alias("refers_to_row"))
    # Stored, so that Spark knows their size before the join: if they are few, payloads are not shuffled.
    revisits = materialize(stored.select("row", "digest").join(first, F.col("digest") == F.col("of"))
                           .where("row <> refers_to_row").select(F.col("row").alias("again"), "refers_to", "refers_to_row"))
    rows = (stored.join(revisits, F.col("row") == F.col("again"), "left")
            .select("row", "page_id", "url", "digest", "refers_to", "refers_to_row",
                    F.when(F.col("again").isNull(), F.col("payload")).alias("payload")))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row, page_id, url, digest, refers_to, refers_to_row, body in zip(*[c.to_pylist() for c in batch.columns]):
                name = f"<urn:page:{row}>"
                about = {"WARC-Type": "response", "WARC-Record-ID": name, "WARC-Date": "1970-01-01T00:00:00Z",
                         "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
                         "Page-ID": page_id, "WARC-Payload-Digest": f"sha256:{digest}"}
                if body is None:
                    about |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to_row}>", "Refers-To-Page-ID": refers_to,
                              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
                    out.append(_record(about, b""))
                else:
                    block = HTTP_HEAD + chunked(body)
                    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                    if len(parts) > 1:
                        about["WARC-Segment-Number"] = 1
                    out.append(_record(about, parts[0]))
                    for k, part in enumerate(parts[1:], 2):
                        out.append(_record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{row}:{k}>",
                                            "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Segment-Origin-ID": name,
                                            "WARC-Segment-Number": k,
                                            "WARC-Segment-Total-Length": len(block) if k == len(parts) else None}, part))
                size += len(body or b"")
                if size > 4 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, size = [], 0
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    (map_batches(rows, records, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))
    remove_copy(revisits)
    remove_copy(stored)


def chunked(body: bytes) -> bytes:
    """``body`` in HTTP's chunked transfer framing."""
    parts = [body[i:i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts]) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The body inside chunked transfer framing; fails if the framing is broken or cut off."""
    out, at = [], 0
    while True:
        line_end = framed.index(b"\r\n", at)
        size = int(framed[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if not size:
            return b"".join(out)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError(f"a chunk of {size} bytes at byte {at} is cut off")
        out.append(framed[at:at + size])
        at += size + 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, url, record_type, record_id, refers_to, refers_to_id, payload) of the pages in gzip archives.

    Continuation records are grouped by the record they continue, ordered by segment number, joined and checked
    against the stated total length; a record with a missing segment fails the read. Only blocks in several segments
    are shuffled. The payload of a revisit is NULL; ``refers_to_id`` names the record that holds it.
    """
    lines = spark.read.option("lineSep", NEXT_RECORD).text(path).select(F.col("value").cast("binary").alias("value"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_record = b""
        for batch in batches:
            out = []
            for line in batch.column(0).to_pylist():
                record = open_record + NEXT_RECORD.encode() + line if open_record else line
                head, _, block = record.partition(b"\r\n\r\n")
                fields = dict(f.split(": ", 1) for f in head.decode().split("\r\n")[1:])
                if not fields:
                    continue
                length = int(fields["Content-Length"])
                if len(block) < length:  # the block itself holds the text that separates records
                    open_record = record
                    continue
                open_record = b""
                number = {k: int(fields[k]) if k in fields else None for k in (
                    "Page-ID", "Refers-To-Page-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length")}
                out.append((fields["WARC-Type"], fields["WARC-Record-ID"], number["Page-ID"], fields.get("WARC-Target-URI"),
                            number["Refers-To-Page-ID"], fields.get("WARC-Refers-To"), number["WARC-Segment-Number"],
                            fields.get("WARC-Segment-Origin-ID"), number["WARC-Segment-Total-Length"], block[:length]))
            if out:
                kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int32(), pa.string(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                                 names=[p.split()[0] for p in PARTS.split(", ")])
        if open_record:
            raise ValueError("the last record of an archive is cut off")

    parts = map_batches(lines, parse, PARTS)
    about = ("page_id", "url", "type", "id", "refers_to", "refers_to_id")
    segments = parts.where("segment is not null").groupBy(F.coalesce("origin", "id").alias("whole")).agg(
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("blocks"), F.max("total").alias("total"),
        F.max(F.when(F.col("origin").isNull(), F.struct(*about))).alias("about"))
    joined = segments.select("about.*", F.aggregate("blocks", F.lit(b"").cast("binary"), lambda a, b: F.concat(a, b["block"])).alias("block"),
                             "total", (F.element_at("blocks", -1)["segment"] == F.size("blocks")).alias("complete"))
    joined = joined.withColumn("block", F.when(F.col("complete") & (F.octet_length("block") == F.col("total")), F.col("block"))
                               .otherwise(F.raise_error(F.concat(F.lit("segments are missing of record "), "id")).cast("binary")))
    whole = parts.where("segment is null").select(*about, "block").unionByName(joined.select(*about, "block"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = []
            for kind, block in zip(batch.column("type").to_pylist(), batch.column("block").to_pylist()):
                head, _, body = block.partition(b"\r\n\r\n")
                payloads.append(None if kind == "revisit" else unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(payloads, pa.binary())],
                                             names=[*about, "payload"])

    return map_batches(whole, decode, "page_id bigint, url string, type string, id string, refers_to bigint, refers_to_id string, payload binary"
                       ).withColumnsRenamed({"type": "record_type", "id": "record_id"})


def page_digests(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to); a revisit has those of the page it refers to."""
    known = materialize(records.select("page_id", "record_type", "record_id", "refers_to", "refers_to_id",
                                       F.octet_length("payload").cast("bigint").alias("bytes"), F.sha2("payload", 256).alias("digest")))
    held = known.where("record_type = 'response'").select(F.col("record_id").alias("held_id"), F.col("bytes").alias("held_bytes"),
                                                          F.col("digest").alias("held_digest"))
    return (known.join(held, F.coalesce("refers_to_id", "record_id") == F.col("held_id"), "left")
            .select("page_id", F.col("held_bytes").alias("payload_bytes"), F.col("held_digest").alias("payload_digest"),
                    "record_type", "refers_to"))
