"""Web captures as WARC files, and back as one nested row per capture.

Every capture is a transaction of three records: the request, the response (or a
revisit of an equal earlier payload) and metadata. The latter two name the
request in ``WARC-Concurrent-To``. Reading joins the records through these
identifiers, so the parts of a transaction may lie in any file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citystream.session import run_folder

VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, payload binary, fields map<string,string>"
)


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def response_id(page_id: int | None, digest: str) -> str:
    """The identifier that revisits of a response can name without having seen it."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'response:{page_id}:{digest}')}>"


def record(kind: str, record_id: str, date: str, headers: dict[str, str], block: bytes) -> bytes:
    """One record as its own gzip member, which readers can seek to."""
    lines = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": date, **headers, "Content-Length": str(len(block))}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items()).encode()
    return gzip.compress(VERSION + b"\r\n" + head + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, least_revisit_bytes: int = 0) -> list[str]:
    """Write every row of ``pages(page_id, url, html)`` as a capture; returns the files.

    The payload is ``html`` in UTF-8, and a null one is empty. Of equal payloads with
    at least ``least_revisit_bytes``, that of the smallest ``page_id`` is stored and the
    others refer to it. Pages without an id are always stored. Line breaks in a URL
    become blanks. A task that runs again writes a new file, and only files of
    finished tasks are listed.
    """
    captures = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    common = (
        captures.where(F.col("page_id").isNotNull() & (F.length("payload") >= least_revisit_bytes))
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
        .select("digest", "first")
    )
    folder = run_folder(pages.sparkSession, "web-archive")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as target:
            for batch in batches:
                for page_id, url, payload, first in zip(*(column.to_pylist() for column in batch.columns)):
                    for part in transaction(page_id, url, payload, first, date):
                        target.write(part)
                    n += 1
        if n:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    joined = captures.join(common, "digest", "left").select("page_id", "url", "payload", "first")
    return [row.path for row in joined.mapInArrow(write, "path string").collect()]


def transaction(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> Iterator[bytes]:
    """The records of one capture; ``first`` is the page that holds an equal payload."""
    digest = sha1_base32(payload)
    request = f"<urn:uuid:{uuid.uuid4()}>"
    uri = " ".join((url or "").splitlines())
    about = {"WARC-Target-URI": uri} if uri else {}
    yield record("request", request, date, about | {"Content-Type": "application/http; msgtype=request"}, b"GET / HTTP/1.1\r\n\r\n")
    about |= {"WARC-Concurrent-To": request}
    common = about | {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response"}
    status = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    if page_id is None or first is None or first == page_id:
        own = request.replace("uuid:", "uuid:0") if page_id is None else response_id(page_id, digest)
        yield record("response", own, date, common, status + payload)
    else:
        refers = {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": response_id(first, digest)}
        yield record("revisit", f"<urn:uuid:{uuid.uuid4()}>", date, common | refers, status)
    fields = f"page-id: {page_id}\r\n" if page_id is not None else ""
    yield record("metadata", f"<urn:uuid:{uuid.uuid4()}>", date, about | {"Content-Type": "application/warc-fields"}, fields.encode())


def parse_records(source) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, with names in lower case, and block of every record of an open stream."""
    while line := source.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := source.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, source.read(int(headers["content-length"]))


def _members(source) -> Iterator[bytes]:
    """The unpacked members of a gzip file, one record each as a rule."""
    data = b""
    while data or (data := source.read(1 << 20)):
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data if unpack.eof else source.read(1 << 20)
            if not data and not unpack.eof:
                raise EOFError("the archive ends within a record")
        yield b"".join(parts)


def _row(headers: dict[str, str], block: bytes) -> tuple:
    kind = headers.get("warc-type")
    payload, fields = None, []
    if kind == "response":
        payload = block.partition(b"\r\n\r\n")[2] if block.startswith(b"HTTP/") else block
    elif kind == "metadata":
        fields = [(n.strip(), v.strip()) for n, c, v in (x.partition(":") for x in block.decode("utf-8", "replace").splitlines()) if c]
    digest = sha1_base32(payload) if payload is not None else (headers.get("warc-payload-digest") or "").removeprefix("sha1:") or None
    return (
        headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
        headers.get("warc-target-uri"), headers.get("warc-date"), digest, None if payload is None else len(payload), payload, fields,
    )


def read_records(spark, paths: Iterable[str]) -> DataFrame:
    """Every record of the archives; size and digest of a response are those of its payload as read."""
    text = pa.string()
    types = [text] * 7 + [pa.int64(), pa.binary(), pa.map_(text, text)]
    names = [part.split(" ")[0] for part in RECORDS.split(", ")]

    def read(batches):
        from io import BytesIO

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(name, compression=None) as source:
                    for member in _members(source):
                        for headers, block in parse_records(BytesIO(member)):
                            rows.append(_row(headers, block))
                            size += len(block) + 500
                        if size >= 1 << 23:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    paths = [(path,) for path in paths]
    return spark.createDataFrame(paths, "path string").repartition(max(1, len(paths))).mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each transaction into one nested row.

    Returns ``page_id``, ``request``, ``response`` (of type response or revisit, with the
    size and digest of the full payload) and ``refers_to``: the page whose response a
    revisit repeats. Responses without a request are not captures.
    """
    part = lambda *kinds: records.where(F.col("record_type").isin(*kinds))
    requests = part("request").select("record_id", F.struct("record_id", "target_uri", "date").alias("request"))
    about = part("metadata").select(F.col("concurrent_to").alias("record_id"), F.col("fields")["page-id"].cast("long").alias("page_id"))
    answers = part("response", "revisit").select(
        F.col("concurrent_to").alias("record_id"), F.col("record_id").alias("own_id"), "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"
    )
    captures = requests.join(answers, "record_id").join(about, "record_id", "left")
    named = part("revisit").select(F.col("refers_to").alias("own_id")).distinct()
    stored = (
        part("response").select("concurrent_to", F.col("record_id").alias("own_id"), "payload_bytes").join(named, "own_id")
        .join(about, F.col("concurrent_to") == about.record_id, "left")
        .groupBy("own_id").agg(F.min("page_id").alias("stored_page"), F.min("payload_bytes").alias("stored_bytes"))
        .withColumnRenamed("own_id", "stored_id")
    )
    return captures.join(stored, F.col("refers_to") == F.col("stored_id"), "left").select(
        "page_id",
        "request",
        F.struct(
            F.col("own_id").alias("record_id"), "record_type", "payload_digest", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload"
        ).alias("response"),
        F.col("stored_page").alias("refers_to"),
    )
