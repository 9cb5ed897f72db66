"""Web archives (WARC 1.1): write captures, read the records back, assemble transactions.

A capture is up to four kinds of records that name each other in WARC-Concurrent-To: the
request, the response (or a revisit, which refers to an equal payload stored elsewhere)
and metadata. Crawlers write them anywhere in their archives; ``assemble`` brings them
together in one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from levelwatch.llm.storage import attempt_name, create, open_shared
from levelwatch.session import materialize, run_dir
from levelwatch.sources.tables import read_table

ARCHIVE_BYTES = 256 << 20  # an archive is closed once it is as long as this
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURED = ("response", "revisit", "resource")

RECORD = ("record_id string, record_type string, target_uri string, date string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes bigint, payload binary")
_RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("date", pa.string()),
                     ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()), ("payload_digest", pa.string()),
                     ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _record(kind: str, record_id: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>"} | {k: v for k, v in headers.items() if v is not None}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in lines.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # each record is a gzip member of its own
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _capture(page_id: int | None, url: str | None, payload: bytes, capture_id: str, refers_to: str | None, date: str) -> list[bytes]:
    uri = None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~")
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    parts = urlsplit(uri or "", allow_fragments=True) if "[" not in (uri or "") else urlsplit("")
    request = f"GET {parts.path or '/'}{'?' * bool(parts.query)}{parts.query} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    linked = common | {"WARC-Concurrent-To": f"<{capture_id}>"}
    answer = common | {"WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                       "Content-Type": "application/http; msgtype=response"}
    if refers_to:
        main = _record("revisit", capture_id, answer | {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}, head)
    else:
        main = _record("response", capture_id, answer, head + payload)
    fields = b"" if page_id is None else f"page-id: {page_id}\r\n".encode()
    return [_record("request", f"{capture_id}:request", linked | {"Content-Type": "application/http; msgtype=request"}, request), main,
            _record("metadata", f"{capture_id}:metadata", linked | {"Content-Type": "application/warc-fields"}, fields)]


def write_archives(pages: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write page_id, url and html to archives in ``folder``; returns their paths, as column ``archive``.

    Of pages with equal payloads the one with the largest page_id is stored as response,
    the others are revisits of it. A null html is an empty payload, a null url is left
    out, a null page_id sorts before all others. Rows that repeat page_id and html get
    the same record ids. Other columns are ignored. No pages give no archives.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    kept = hashed.groupBy("digest").agg(F.max("page_id").alias("stored"))
    name = lambda page: F.concat(F.lit("urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(":"), F.col("digest"))
    rows = hashed.join(kept, "digest").select(
        "page_id", "url", "payload", name("page_id").alias("capture_id"),
        F.when(~F.col("page_id").eqNullSafe(F.col("stored")), name("stored")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, paths = None, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if file is None or file.tell() >= archive_bytes:
                    if file:
                        file.close()
                    paths.append(f"{folder}/{attempt_name('pages')}-{len(paths):04d}.warc.gz")
                    file = create(paths[-1])
                for record in _capture(*row, date):
                    file.write(record)
        if file:
            file.close()
            yield pa.RecordBatch.from_arrays([pa.array(paths)], ["archive"])

    rows.mapInArrow(write, "archive string").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


def _read_archive(path: str, with_payload: bool) -> Iterator[tuple]:
    raw = io.BufferedReader(open_shared(path), 1 << 20)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw), 1 << 18) if raw.peek(2)[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{path}: expected a record, found {line[:40]!r}")
        headers: dict[str, list[str]] = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(key.strip().lower(), []).append(value.strip())
        get = lambda key: headers.get(key, [None])[0]
        length = int(get("content-length") or 0)
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"{path}: the last record is cut off")
        size, digest, http = len(block), get("warc-payload-digest"), (get("content-type") or "").startswith("application/http")
        if http:
            head, _, block = block.partition(b"\r\n\r\n")
            stated = [int(v) for k, _, v in (h.partition(b":") for h in head.split(b"\r\n")) if k.strip().lower() == b"content-length"]
            size = stated[0] if get("warc-type") == "revisit" and stated else len(block)
        if digest and digest.startswith("sha1:") and get("warc-type") == "response" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest[5:]:
            raise ValueError(f"{path}: the payload of {get('warc-record-id')} does not match its digest")
        plain = lambda value: value and value.strip("<>")
        keep = with_payload or get("warc-type") == "metadata"
        yield (plain(get("warc-record-id")), get("warc-type"), get("warc-target-uri"), get("warc-date"),
               [plain(v) for v in headers.get("warc-concurrent-to", [])], plain(get("warc-refers-to")), digest, size, block if keep else None)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the archives named in column ``archive``, compressed or not, one row each.

    Payloads are the HTTP bodies, or whole blocks where there is no HTTP message; their
    digests are checked. payload_bytes is the length of the full payload, for revisits as
    stated in the stored HTTP header. ``with_payload=False`` keeps only those of metadata.
    """
    n_archives = max(1, archives.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["archive"].to_pylist():
                rows, size = [], 0
                for row in _read_archive(path, with_payload):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.types)], schema=_RECORD)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.types)], schema=_RECORD)

    return archives.select("archive").repartition(n_archives, "archive").mapInArrow(read, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: its response, revisit or resource, with request and metadata nested.

    Requests and metadata belong to a capture if either names the other as concurrent, or
    if metadata and a request of the capture do. Several requests: the one with the
    smallest id. Missing parts are null or an empty array. Records that share an id are
    copies and count once; records without id, and parts of no capture, are left out.
    """
    known = records.where("record_id is not null").dropDuplicates(["record_id"])
    main = known.where(F.col("record_type").isin(*CAPTURED))
    parts = known.where(F.col("record_type").isin("request", "metadata"))
    named = records.select("record_id", "record_type", F.explode("concurrent_to").alias("other"))
    # Links from a part to what it is concurrent to, whichever of the two names the other.
    links = (named.where(~F.col("record_type").isin(*CAPTURED)).select(F.col("record_id").alias("part"), F.col("other").alias("to"))
             .union(named.select(F.col("other").alias("part"), F.col("record_id").alias("to"))).distinct())
    direct = links.join(main.select(F.col("record_id").alias("to")), "to", "left_semi").select("part", F.col("to").alias("capture"))
    through = (links.join(direct.select(F.col("part").alias("to"), "capture"), "to").select("part", "capture"))
    owned = parts.join(direct.union(through).distinct(), F.col("record_id") == F.col("part"))
    row = F.struct("record_id", "date", "payload_bytes", "payload")
    nested = owned.groupBy("capture").agg(
        F.min(F.when(F.col("record_type") == "request", row)).alias("request"),
        F.sort_array(F.collect_list(F.when(F.col("record_type") == "metadata", row))).alias("metadata"))
    return main.join(nested, F.col("record_id") == F.col("capture"), "left").select(
        *(c for c in main.columns if c != "concurrent_to"), "request",
        F.coalesce("metadata", F.array().cast(nested.schema["metadata"].dataType)).alias("metadata"))


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to web archives with repeated payloads stored once, as read back."""
    archives = write_archives(read_table(spark, folder, "pages"), run_dir(spark, "web_archive"), "2025-01-01T00:00:00Z")
    records = materialize(read_archives(archives, with_payload=False))  # the joins below read them several times
    captures = assemble(records)
    fields = F.element_at("metadata.payload", 1).cast("string")
    return captures.select(
        F.regexp_extract(fields, "page-id: (-?[0-9]+)", 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type",
        F.regexp_extract("refers_to", "^urn:page:(-?[0-9]+):", 1).try_cast("long").alias("refers_to"),
        "target_uri", F.col("request.record_id").isNotNull().alias("has_request"))
