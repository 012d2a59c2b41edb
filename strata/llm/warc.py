"""Web archives written with an index, and read back by byte ranges.

Each record is its own gzip member in a WARC file. While writing, the index gets a row per
record: file, offset, length, URL and payload digest. Readers choose records in the index
and fetch them alone: ranges are sorted by file and offset, and neighbours are read at once.

Of pages with equal payloads the one with the smallest id is a ``response``; the others are
``revisit`` records that name it and carry only the headers. A null html is an empty payload,
a null URL an empty one. Pages with a null id come last and are never referred to.
Archives go to a folder that all executors share. A task that is run again writes new
files; the index names only those of the attempt that succeeded.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.session import new_run_dir, table_path

MIN_REVISIT_BYTES = 0
FILE_BYTES = 256 << 20
#: Ranges closer than this are fetched together, up to READ_BYTES at a time.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
#: Archive bytes that one task reads.
TASK_BYTES = 8 << 20
_INDEX = "page_id long, url string, digest string, file string, offset long, length long"
_END = b"\r\n\r\n"


def _sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str, payload: bytes, digest: str, response: int | None, revisit: bool) -> bytes:
    """One compressed record; the block of a revisit keeps the HTTP headers alone."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if not revisit:
        block += payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page is None else page}>",
            "WARC-Target-URI: " + " ".join(url.split()), f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{response}>"]
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress("\r\n".join(head).encode() + _END + block + _END) + packer.flush()


def _parse(record: bytes) -> tuple[int, str, str, int | None]:
    """Payload length, digest, type and referred page of a compressed record."""
    head, _, block = zlib.decompress(record, wbits=31).partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(_END)
    length = int(http.rsplit(b": ", 1)[1])
    if fields["WARC-Type"] == "revisit":
        return length, fields["WARC-Payload-Digest"].removeprefix("sha1:"), "revisit", int(fields["WARC-Refers-To"][len("<urn:page:"):-1])
    return len(payload), _sha1(payload), "response", None


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files under ``folder``; returns their index."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("key"))
    first = stored(keyed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("key")
                   .agg(F.min("page_id").alias("response"), F.count("*").alias("copies")).where("copies > 1").drop("copies"), "repeated-payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page, url, html, response in zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "response"))):
                if out is None or offset >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)  # records are compressed one by one
                digest = _sha1(html)
                record = _record(page, url, html, digest, response, response is not None and page != response)
                out.write(record)
                rows.append((page, url, digest, name, offset, len(record)))
                offset += len(record)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = list(zip(*rows)) or [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "url", "digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    # Copies of one payload may be a third of all pages: the stored table lets the join split them.
    return stored(keyed.join(first, "key", "left").select("page_id", "url", "payload", "response").mapInArrow(write, _INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index`` names: page_id, payload_bytes, payload_digest, record_type, refers_to."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        name, source = None, None
        for batch in batches:
            files, offsets, lengths = (batch.column(c).to_pylist() for c in ("file", "offset", "length"))
            found, begin = [], 0
            while begin < len(files):
                end = begin + 1
                while (end < len(files) and files[end] == files[begin] and offsets[end] - offsets[end - 1] - lengths[end - 1] <= GAP_BYTES
                       and offsets[end] + lengths[end] - offsets[begin] <= READ_BYTES):
                    end += 1
                if files[begin] != name:
                    if source is not None:
                        source.close()
                    name = files[begin]
                    source = store.open_input_file(f"{root}/{name}")
                start = offsets[begin]
                data = source.read_at(offsets[end - 1] + lengths[end - 1] - start, start)
                found += [_parse(data[offsets[i] - start:offsets[i] - start + lengths[i]]) for i in range(begin, end)]
                begin = end
            columns = list(zip(*found)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string(), pa.int64())))],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
        if source is not None:
            source.close()

    # The index is small beside the records that it names: their lengths say how many tasks to use.
    tasks = max(1, -(-(index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES))
    return (index.select("page_id", "file", "offset", "length").repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
            .mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back through the index."""
    folder = new_run_dir(spark, "warc")
    return read_records(write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder), folder)
