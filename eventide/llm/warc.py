"""Web archives (WARC 1.1) of crawled pages, written and read in chunks.

Payloads travel as a table of chunks: a record's key, a chunk number and at most
``chunk`` bytes. Digests, archive files and readers all work through this table
chunk by chunk, so that no task ever holds a whole payload of its own making.
Pages with equal payloads are stored once: the others become revisit records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import stored

CHUNK = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(pages: DataFrame, chunk: int = CHUNK, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The chunked record table: ``page``, ``place`` (a hash of the row), ``url``, ``number`` and ``data``.

    A null or empty payload has one empty chunk. The chunks of a record follow each other.
    """
    body = F.coalesce(F.col(f"`{html}`"), F.lit("")).cast("binary")
    rows = pages.select(F.col(f"`{page_id}`").cast("string").alias("page"), F.xxhash64(f"`{page_id}`", f"`{url}`", f"`{html}`").alias("place"),
                        F.col(f"`{page_id}`").alias("rank"), F.col(f"`{url}`").cast("string").alias("url"), body.alias("body"))
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("body") / chunk) - 1).cast("int")
    rows = rows.withColumn("number", F.explode(F.sequence(F.lit(0), last)))
    return rows.select("page", "place", "rank", "url", "number", F.expr(f"substring(body, number * {chunk} + 1, {chunk})").alias("data"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digests of each record, carried from chunk to chunk."""
    record, size, short, long = None, 0, hashlib.sha1(), hashlib.sha256()

    def row() -> pa.RecordBatch:
        names = ["page", "place", "rank", "bytes", "sha1", "sha256"]
        values = [*record, pa.array([size], pa.int64()), pa.array([base64.b32encode(short.digest()).decode()]), pa.array([long.digest()], pa.binary())]
        return pa.RecordBatch.from_arrays(values, names=names)

    done = []
    for batch in batches:
        for k, (number, data) in enumerate(zip(batch.column("number").to_pylist(), batch.column("data"))):
            if number == 0:
                if record:
                    done.append(row())
                record, size, short, long = [batch.column(c)[k:k + 1] for c in ("page", "place", "rank")], 0, hashlib.sha1(), hashlib.sha256()
            data = data.as_buffer()
            size += data.size
            short.update(data)
            long.update(data)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
            done = []
    if record:
        yield row()


def _name(page: str | None, place: int, copy: int = 0) -> str:
    """The record id of a page; pages that repeat in every column are told apart by ``copy``."""
    return f"<urn:page:{'' if page is None else quote(page, safe='') or '%'}:{place & (1 << 64) - 1:016x}:{copy}>"


def _head(row: dict, copy: int, date: str) -> tuple[bytes, bool]:
    """Headers of a record up to its payload, and whether a payload follows."""
    revisit = row["revisit"] or copy > 0
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    name = _name(row["page"], row["place"], copy)
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "") or name[1:-1]
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", name), ("WARC-Date", date), ("WARC-Target-URI", uri),
              ("WARC-Payload-Digest", f"sha1:{row['sha1']}"), ("Content-Type", "application/http; msgtype=response"),
              ("Content-Length", str(len(http) + (0 if revisit else row["bytes"])))]
    if revisit:
        fields += [("WARC-Profile", REVISIT), ("WARC-Refers-To", _name(row["first_page"], row["first_place"]))]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + http, not revisit


def write_archives(pages: DataFrame, folder: str, chunk: int = CHUNK, created: datetime | None = None,
                   page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record for each page to gzip-compressed archives in ``folder``, which all executors must reach.

    Of pages with equal payloads, the one with the largest id is stored as a response and the
    others as revisits of it. Null payloads count as empty. Rows that repeat an id are records
    of their own; null ids rank below all others. Returns the archives' names (``file``) and
    numbers of records; a repeated task writes a file of its own, and only the files of tasks
    that counted are named. An empty table gives no archives.
    """
    spark = pages.sparkSession
    chunks = payload_chunks(pages, chunk, page_id, url, html)
    rank = chunks.schema["rank"].dataType.simpleString()
    digests = stored(spark, chunks.drop("url").mapInArrow(_digests, f"page string, place long, rank {rank}, bytes long, sha1 string, sha256 binary"), "digests")
    records = digests.groupBy("page", "place", "rank", "bytes", "sha1", "sha256").agg(F.count("*").alias("copies"))
    first = digests.groupBy("sha256").agg(F.max(F.struct("rank", "place", "page")).alias("first"))
    same = F.col("first.page").eqNullSafe(F.col("page")) & (F.col("first.place") == F.col("place"))
    key = F.concat_ws(":", "place", "page")  # without a colon if there is no page id
    records = records.join(first, "sha256").select(
        key.alias("of"), "bytes", "sha1", "copies", (~same).alias("revisit"),
        F.col("first.page").alias("first_page"), F.col("first.place").alias("first_place"))
    rows = chunks.drop("rank").withColumn("key", key).join(records, F.col("key") == F.col("of")).where("number = 0 or not revisit")
    # Pages that repeat in every column share their chunks. Numbering these keeps the chunks of a page together in one task.
    copy = F.row_number().over(Window.partitionBy("key", "number").orderBy("url"))
    rows = rows.withColumn("copy", copy).where("copy = 1").drop("of", "copy").sortWithinPartitions("key", "number").drop("key")
    date = (created or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"pages-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        out, packer, later, count = None, None, [], 0

        def finish() -> None:
            """End the open record and write those of its page's further copies."""
            nonlocal packer
            if packer:
                out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                packer = None
            for head in later:
                out.write(gzip.compress(head + b"\r\n\r\n", 1))

        for batch in batches:
            out = out or store.open_output_stream(f"{root}/{name}", compression=None)
            heads = batch.select([c for c in batch.schema.names if c != "data"]).to_pylist()
            for row, data in zip(heads, batch.column("data")):
                if row["number"] == 0:
                    finish()
                    head, whole = _head(row, 0, date)
                    later = [_head(row, k, date)[0] for k in range(1, row["copies"])]
                    count += row["copies"]
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    out.write(packer.compress(head))
                    if not whole:
                        continue
                out.write(packer.compress(data.as_buffer()))
        if out:
            finish()
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count], pa.int64())], names=["file", "records"])

    return stored(spark, rows.mapInArrow(run, "file string, records long"), "archives")


def _read_head(stream: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name; the first line stands under the empty name."""
    fields = {"": stream.readline().decode().strip()}
    while line := stream.readline().strip():
        key, _, value = line.decode().partition(":")
        fields[key.lower()] = value.strip()
    return fields


def _page(name: str) -> str | None:
    return {"": None, "%": ""}.get(part := name.split(":")[2], unquote(part))


def read_archives(archives: DataFrame, folder: str, chunk: int = CHUNK, data: bool = True) -> DataFrame:
    """The chunked record table of archives: a row for each chunk of a record's payload.

    ``page``, ``record_type``, ``refers_to`` (for revisits), ``number``, ``data`` (null for
    revisits and on request), ``payload_bytes`` and ``payload_digest`` of the full payload, and
    ``digest_so_far``, carried from chunk to chunk; ``last`` marks a record's last chunk. A
    payload that doesn't match its digest is an error.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for file in (f for batch in batches for f in batch.column("file").to_pylist()):
            rows: list[dict] = []
            held = 0
            with store.open_input_stream(f"{root}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                while (head := _read_head(stream))[""]:
                    http = _read_head(stream)
                    size, revisit = int(http["content-length"]), head["warc-type"] == "revisit"
                    digest, so_far, left, number = head["warc-payload-digest"].removeprefix("sha1:"), hashlib.sha1(), 0 if revisit else size, 0
                    while True:
                        body = stream.read(min(chunk, left))
                        so_far.update(body)
                        left -= len(body)
                        held += len(body) if data else 0
                        running = None if revisit else base64.b32encode(so_far.digest()).decode()
                        rows.append({"page": _page(head["warc-record-id"]), "record_type": head["warc-type"],
                                     "refers_to": _page(head["warc-refers-to"]) if revisit else None, "number": number, "data": body if data and not revisit else None,
                                     "payload_bytes": size, "payload_digest": digest, "digest_so_far": running, "last": left == 0})
                        number += 1
                        if len(rows) == 5000 or held >= 4 * chunk:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                        if not left:
                            break
                        if not body:
                            raise ValueError(f"{file} ends within a record")
                    if not revisit and running != digest:
                        raise ValueError(f"the payload of page {_page(head['warc-record-id'])} in {file} doesn't match its digest")
                    stream.read(4)
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("number", pa.int32()), ("data", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("digest_so_far", pa.string()), ("last", pa.bool_())])
    files = archives.select("file").repartition(int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions")), "file")
    return files.mapInArrow(run, "page string, record_type string, refers_to string, number int, data binary, payload_bytes long, payload_digest string, digest_so_far string, last boolean")
