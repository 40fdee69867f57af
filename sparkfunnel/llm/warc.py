"""Web pages as WARC archives: a deterministic sharded writer, and a reader.

Pages are put in id order and cut into shards by boundaries that depend on the data alone.  Each
shard is written as gzip members, one per record, and rolled over to a new file at a compressed
size, so equal input gives equal files however Spark deals out the work.  A task writes under a
temporary name that no other attempt uses and reports it in a manifest, which Spark commits for
successful tasks only.  The files named there then get their final names, a step that can be repeated.

Archives hold one full response for each payload; other pages with the same payload are revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfunnel.config import new_run_dir
from sparkfunnel.sources.writers import stored

SHARD_BYTES = 256 << 20
FILE_BYTES = 16 << 20
#: Page ids looked at to cut shards.
_SAMPLE = 10_000
_MANIFEST = "temporary string, name string, records long, bytes long, sha256 string"


def payload_digest(payload: bytes) -> str:
    """The payload's SHA-1 in base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One record: a response, or a revisit of the page ``first``, whose block has only the headers."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {"WARC-Type": "response", "WARC-Record-ID": _name(page_id), "WARC-Date": date,
               "WARC-Target-URI": quote(url or _name(page_id)[1:-1], safe="%/:?#[]@!$&'()*+,;=~"),
               "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if first is None:
        block += payload
    else:
        headers |= {"WARC-Type": "revisit", "WARC-Refers-To": _name(first),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    headers |= {"WARC-Block-Digest": f"sha1:{payload_digest(block)}", "Content-Length": str(len(block))}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of a gzipped archive."""
    data = gzip.GzipFile(fileobj=io.BytesIO(archive)).read()
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        headers = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += 4


def _shard(page_id: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``page_id``, by binary search."""
    if not bounds:
        return F.lit(0)
    table = F.array(*map(F.lit, bounds))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    return F.coalesce(F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= page_id, at + step).otherwise(at)), F.lit(0))


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, date: str = "1970-01-01T00:00:00Z",
                   shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) below ``folder`` and return the manifest of its files.

    ``folder`` is a path or URI that executors can write to through PyArrow's file systems.  Of pages
    with equal payloads of at least ``least_revisit`` bytes, all with the smallest ``page_id`` are
    responses and the others revisit it.  A null html is an empty payload; a null id sorts first.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = stored(pages.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("size")), "warc-digests")
    firsts = digests.where((F.col("size") >= least_revisit) & F.col("page_id").isNotNull()).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").drop("last")
    revisits = digests.join(firsts, "digest").where("page_id > first").select("page_id", "first", "digest").distinct()
    total = digests.agg(F.sum("size")).first()[0] or 0
    shards = 1 + total // shard_bytes
    sample = sorted(r[0] for r in digests.where("page_id IS NOT NULL").select("page_id").distinct()
                    .orderBy(F.xxhash64("page_id"), "page_id").limit(_SAMPLE).collect()) if shards > 1 else []
    bounds = sorted({sample[len(sample) * k // shards] for k in range(1, shards)}) if sample else []
    empty = F.lit(None).cast("string")
    rows = (pages.select("page_id", F.lit(None).cast("long").alias("first"), empty.alias("digest"), "url", "html")
            .union(revisits.select("page_id", "first", "digest", empty, empty))
            .withColumn("shard", _shard(F.col("page_id"), bounds)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{root}/temporary", recursive=True)
        done, shard, number, buffer, count, note = [], None, 0, io.BytesIO(), 0, (None, {})

        def close():
            raw = buffer.getvalue()
            temporary = f"{root}/temporary/{uuid.uuid4().hex}"
            with store.open_output_stream(temporary) as out:
                out.write(raw)
            done.append((temporary, f"{root}/part-{shard:06d}-{number:06d}.warc.gz", count, len(raw), hashlib.sha256(raw).hexdigest()))

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                page_id, first, digest, url, html, own = row
                if html is None:  # tells that the page that follows is a revisit if it has this payload
                    note = (page_id, (note[1] if note[0] == page_id else {}) | {digest: first})
                    continue
                if count and (own != shard or buffer.tell() >= file_bytes):
                    close()
                    number, buffer, count = (number + 1 if own == shard else 0), io.BytesIO(), 0
                shard = own
                payload = html.encode()
                earlier = note[1].get(hashlib.sha1(payload).hexdigest()) if note[0] == page_id and note[1] else None
                record = _record(page_id, url, payload, earlier, date)
                buffer.write(gzip.compress(record, 6, mtime=0))
                count += 1
        if count:
            close()
        yield pa.RecordBatch.from_arrays([pa.array([d[k] for d in done], t) for k, t in enumerate(
            (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()))], ["temporary", "name", "records", "bytes", "sha256"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for old, new in zip(batch.column("temporary").to_pylist(), batch.column("name").to_pylist()):
                if store.get_file_info(old).type != fs.FileType.NotFound:  # else an earlier attempt has moved it
                    store.move(old, new)
            yield batch

    order = ["shard", "page_id", F.col("html").isNotNull(), "url", "html"]
    spread = rows.repartition(int(shards), "shard") if shards > 1 else rows.repartition(1)
    manifest = stored(spread.sortWithinPartitions(*order).mapInArrow(write, _MANIFEST), "warc-manifest")
    return stored(manifest.mapInArrow(name, _MANIFEST), "warc-committed").drop("temporary")


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``: ``page_id, url, record_type, refers_to,
    payload_bytes, payload_digest`` and ``html``, which is null for revisits and without ``payloads``.  A payload that doesn't match
    its digest is an error."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda text: int(text[10:-1]) if text and text[10:-1] else None
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in records(content.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"]
                    if kind == "response" and payload_digest(payload) != digest:
                        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                    rows.append((number(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], kind, number(headers.get("WARC-Refers-To")),
                                 size, digest, payload.decode() if payloads and kind == "response" else None))
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), (
                    pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "html"])

    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").option("pathGlobFilter", "*.warc.gz").load(folder)
    return files.select("content").mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in the shared folder and list what the archives hold: ``page_id,
    payload_bytes, payload_digest, record_type, refers_to``."""
    folder = new_run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{base}/pages.parquet"), folder, shard_bytes=32 << 20, file_bytes=4 << 20)
    return read_archives(spark, folder, payloads=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
