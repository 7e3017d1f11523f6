"""WARC archives: writing pages as records, and reading records back.

A block of more than a segment's size is spread over continuation records, and response
bodies are framed in chunks.  Reading groups the segments of a record by the identifier
of its first one, orders them by segment number, verifies their total length and undoes
the chunked framing.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyledger.llm.work import sent_if_small, written

# Bytes of a block before it goes on in another record, and of one chunk of a body.
SEGMENT_BYTES, CHUNK_BYTES = 64 << 10, 16 << 10
# Records of one archive file; a reader takes a file as a whole.
FILE_RECORDS = 2_000
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
    "origin string, segment int, total_length long, block binary"
)


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def _records_of_page(page: int | None, copy: int, url: str | None, payload: bytes, first: int | None) -> Iterator[bytes]:
    """The records of one page: a revisit of page ``first``, or a response in as many segments as it takes."""
    urn = f"<urn:page:{page}#{copy}"
    uri = None if url is None else " ".join(url.split())
    about = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}"}
    if first is not None:
        headers = {"WARC-Type": "revisit", "WARC-Record-ID": f"{urn}>", "WARC-Refers-To": f"<urn:page:{first}>", **about}
        yield _record(headers, b"HTTP/1.1 200 OK\r\n\r\n")
        return
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    block = b"".join([RESPONSE, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"])
    if len(block) <= SEGMENT_BYTES:
        yield _record({"WARC-Type": "response", "WARC-Record-ID": f"{urn}>", **about}, block)
        return
    for number, start in enumerate(range(0, len(block), SEGMENT_BYTES), 1):
        headers = {"WARC-Type": "response", "WARC-Record-ID": f"{urn}>", **about}
        if number > 1:
            headers = {"WARC-Type": "continuation", "WARC-Record-ID": f"{urn}.{number}>", "WARC-Segment-Origin-ID": f"{urn}>"}
        headers["WARC-Segment-Number"] = number
        if start + SEGMENT_BYTES >= len(block):
            headers["WARC-Segment-Total-Length"] = len(block)
        yield _record(headers, block[start : start + SEGMENT_BYTES])


def _pages_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            rows = zip(*(column.to_pylist() for column in batch.slice(start, 200).columns))
            made = [record for row in rows for record in _records_of_page(*row)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])


def write_archive(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    payload_col: str = "html",
    url_col: str = "url",
    least_revisit: int = 100,
) -> None:
    """Write ``pages`` to gzipped WARC files in the new folder ``path``.

    Of the pages with the same payload of at least ``least_revisit`` bytes, the one with
    the smallest id becomes a response, and the others revisits that refer to it.  A null
    payload is written as an empty one.  Repeated rows each get their own record; a page
    without an id is always a response.
    """
    own = pages.select(
        F.col(id_col).cast("long").alias("page"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= least_revisit, F.sha2("payload", 256)))
    repeated = own.where("digest is not null").groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("n"))
    repeated = sent_if_small(written(repeated.where("n > 1").select("digest", "first"), "repeated-payloads"))
    rows = own.join(repeated, "digest", "left").select(
        "page",
        F.monotonically_increasing_id().alias("copy"),
        "url",
        "payload",
        F.when(F.col("page") > F.col("first"), F.col("first")).alias("first"),
    )
    # A text file of records, each ended by an empty line after its block, is an archive.
    records = rows.mapInArrow(_pages_to_records, "record binary").select(F.col("record").cast("string"))
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "maxRecordsPerFile": FILE_RECORDS}
    records.write.options(**options).text(path)


def _parse(content: bytes) -> Iterator[tuple]:
    """The records of one archive file."""
    data, at = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content, 0
    while (at := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        number, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
        yield (
            headers.get("warc-record-id"),
            headers.get("warc-type"),
            headers.get("warc-target-uri"),
            headers.get("warc-refers-to"),
            headers.get("warc-payload-digest"),
            headers.get("warc-segment-origin-id"),
            number and int(number),
            total and int(total),
            data[end + 4 : at],
        )


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _files_to_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    text = [(n, pa.string()) for n in ("record_id", "record_type", "target_uri", "refers_to", "payload_digest", "origin")]
    schema = pa.schema([*text, ("segment", pa.int32()), ("total_length", pa.int64()), ("block", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, held = [], 0
            for row in _parse(content.as_py()):
                rows.append(row)
                held += len(row[-1])
                if held > 4 << 20:
                    yield _batch(rows, schema)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in ``path``, gzipped or not, segments apart.

    A file is read as a whole, so it has to fit into a task's memory.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_files_to_records, RECORD_SCHEMA)


def unchunked(block: bytes) -> bytes:
    """The body of an HTTP response, without chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _blocks_to_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            payloads = []
            for total, blocks in zip(part.column("total_length").to_pylist(), part.column("blocks").to_pylist()):
                block = b"".join(blocks)
                payloads.append(unchunked(block) if total in (None, len(block)) else None)
            names = [n for n in part.schema.names if n not in ("total_length", "blocks")]
            yield pa.RecordBatch.from_arrays([*map(part.column, names), pa.array(payloads, pa.binary())], [*names, "payload"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The whole records of an archive: id, type, URI, reference, declared digest and payload.

    Segments are put together; a record that lacks some, or whose length is not the
    declared one, has a null payload.  A revisit has an empty payload.
    """
    about = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    records = read_records(spark, path)
    single = records.where("segment is null").select(*about, "total_length", F.array("block").alias("blocks"))
    # Only the records in segments are shuffled.
    segments = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("id"))
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = segments.agg(
        *(F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about),
        F.coalesce(F.max("total_length"), F.lit(-1)).alias("total_length"),
        F.transform(parts, lambda p: p["block"]).alias("blocks"),
    )
    schema = ", ".join([*(f"{c} string" for c in about), "payload binary"])
    return single.union(joined.drop("id")).mapInArrow(_blocks_to_payloads, schema)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Per record of an archive written by ``write_archive``: the page, and its payload's size and digest.

    Revisits take the size from the response that holds their payload.
    """
    number = "<urn:page:([0-9-]+)"
    read = read_archive(spark, path).select(
        F.regexp_extract("record_id", number, 1).try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.regexp_replace("payload_digest", "^sha256:", ""))
        .otherwise(F.sha2("payload", 256))
        .alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", number, 1).try_cast("long").alias("refers_to"),
    )
    read = written(read, "archived-pages")
    sizes = read.where("record_type = 'response'").groupBy("payload_digest").agg(F.max("payload_bytes").alias("size"))
    revisits = read.where("record_type = 'revisit'").join(sizes, "payload_digest", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read.where("record_type <> 'revisit'").select(columns).union(
        revisits.withColumn("payload_bytes", F.col("size")).select(columns)
    )
