"""WARC archives of web captures: writing, reading and assembly of transactions.

A capture is a response record with a request and a metadata record that name
it in ``WARC-Concurrent-To``. Captures whose payloads are equal share one
response; the others are revisit records that refer to it and hold only the
HTTP header. Archives are files of gzip members, one per record.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.storage import new_shared_folder, open_file, stage, write_file

# Uncompressed payload bytes after which an archive is closed.
ARCHIVE_BYTES = 128 * 2**20
_BATCH_BYTES = 16 * 2**20
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, type string, concurrent_to string, refers_to string, target_uri string, fields map<string,string>, payload_digest string, payload_bytes long"


def payload_digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _response_id(capture_id, digest: str) -> str:
    """The record id of a response: fixed by the capture's id and payload, or new where the id is null."""
    return f"<urn:uuid:{uuid.uuid4() if capture_id is None else uuid.uuid5(uuid.NAMESPACE_URL, f'capture:{capture_id}:{digest}')}>"


def _record(kind: str, record_id: str, uri: str, date: str, content_type: str, block: bytes, **fields: str) -> bytes:
    """One record as a gzip member; field names are written with dashes."""
    header = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Target-URI": uri, "WARC-Date": date}
    header |= {f"WARC-{name.replace('_', '-')}": value for name, value in fields.items()}
    header |= {"Content-Type": content_type, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in header.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 4, mtime=0)


def _capture(capture_id, uri: str | None, payload: bytes, refers_to, date: str) -> Iterator[bytes]:
    """The request, response or revisit, and metadata records of a capture."""
    uri = "".join((uri or "").split()) or "urn:unknown"
    digest = payload_digest(payload)
    response = _response_id(capture_id, digest)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"Payload_Digest": f"sha1:{digest}"}
    message = "application/http; msgtype="
    if refers_to is None:
        yield _record("response", response, uri, date, message + "response", http + payload, **fields)
    else:
        yield _record("revisit", response, uri, date, message + "response", http, Profile=_IDENTICAL, Refers_To=_response_id(refers_to, digest), **fields)
    yield _record("request", f"<urn:uuid:{uuid.uuid4()}>", uri, date, message + "request", b"GET / HTTP/1.1\r\n\r\n", Concurrent_To=response)
    about = "" if capture_id is None else f"capture-id: {capture_id}\r\n"
    yield _record("metadata", f"<urn:uuid:{uuid.uuid4()}>", uri, date, "application/warc-fields", about.encode(), Concurrent_To=response)


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, size = [], 0

        def close() -> pa.RecordBatch:
            uri = f"{folder}/{uuid.uuid4().hex}.warc.gz"
            write_file(uri, records)
            return pa.RecordBatch.from_pydict({"uri": [uri]})

        for batch in batches:
            for capture_id, uri, payload, refers_to in zip(*batch.columns, strict=True):
                payload = payload.as_py() or b""
                records.extend(_capture(capture_id.as_py(), uri.as_py(), payload, refers_to.as_py(), date))
                size += len(payload)
                if size >= ARCHIVE_BYTES:
                    yield close()
                    records, size = [], 0
        if records:
            yield close()

    return run


def write_archives(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Write one capture per row; return the archives' ``uri``s.

    Of rows with equal payloads, the one with the smallest id is written in
    full. A null payload is empty, a null address ``urn:unknown``. Rows that
    repeat an id with another payload are captures of their own; those equal in
    both share a response id. Rows with a null id are written in full, each with
    a response id of its own. An empty table gives no archive. Other columns are ignored.
    """
    folder = new_shared_folder(pages.sparkSession, "warc")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    captures = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    digests = stage(captures.where("id is not null").select("id", "digest"), "digests")
    shared = stage(digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last").select("digest", "first"), "payloads")
    revisits = stage(digests.join(shared, "digest").where("id <> first").select(F.col("id").alias("revisit"), F.col("digest").alias("revisit_digest"), "first").distinct(), "revisits")
    rows = captures.join(revisits, (F.col("id") == F.col("revisit")) & (F.col("digest") == F.col("revisit_digest")), "left").select("id", "url", "payload", "first")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stage(rows.mapInArrow(_writer(folder, date), "uri string"), "archives")


def parse_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(header fields in lower case, block)`` of every record of an archive."""
    with gzip.GzipFile(fileobj=file) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            header = {}
            while (line := stream.readline().strip()):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                header[name.lower()] = value.strip()
            yield header, stream.read(int(header["content-length"]))


def _http_fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("latin-1").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _row(header: dict[str, str], block: bytes) -> tuple:
    """A record's row; a response's digest and length are taken from its payload."""
    kind, digest, length, payload = header["warc-type"], header.get("warc-payload-digest", "").removeprefix("sha1:") or None, None, None
    if kind in ("response", "revisit", "request"):
        head, _, payload = block.partition(b"\r\n\r\n")
        fields = _http_fields(head)
        length = int(fields.get("content-length", 0)) if kind == "revisit" else len(payload)
        digest = payload_digest(payload) if kind == "response" else digest
    else:
        fields = _http_fields(block)
    return header["warc-record-id"], kind, header.get("warc-concurrent-to"), header.get("warc-refers-to"), header.get("warc-target-uri"), fields, digest, length, payload if kind == "response" else None


def _reader(with_payload: bool):
    types = [pa.string()] * 5 + [pa.map_(pa.string(), pa.string()), pa.string(), pa.int64(), pa.binary()]
    names = ["record_id", "type", "concurrent_to", "refers_to", "target_uri", "fields", "payload_digest", "payload_bytes", "payload"]
    last = len(names) if with_payload else len(names) - 1

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True))
        columns[5] = [list(x.items()) for x in columns[5]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns[:last], types[:last], strict=True)], names=names[:last])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0):
                rows, size = [], 0
                with open_file(uri.as_py()) as file:
                    for header, block in parse_records(file):
                        rows.append(_row(header, block))
                        size += len(block) + 1000
                        if size >= _BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def read_records(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record of the archives named in the column ``uri``."""
    spread = archives.select("uri").repartition(2 * archives.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(_reader(with_payload), _RECORD + (", payload binary" if with_payload else ""))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row ``(capture, response, requests, metadata)`` per capture.

    ``capture`` is the id of the response or revisit record in ``response``.
    Requests and metadata records join it when they name it in
    ``concurrent_to``; metadata may also name the capture's request. Records
    that name a missing response give a row with a null ``response``; those
    that name nothing belong to no capture. Repeated response records get a
    row each.
    """
    row = F.struct(*records.columns)
    responses = records.where("type in ('response', 'revisit')").select(F.col("record_id").alias("capture"), row.alias("response"))
    requests = records.where("type = 'request' and concurrent_to is not null").select(F.col("concurrent_to").alias("capture"), F.col("record_id").alias("request_id"), row.alias("record"))
    metadata = records.where("type = 'metadata' and concurrent_to is not null").select("concurrent_to", row.alias("record"))
    metadata = metadata.join(requests.select(F.col("capture").alias("via"), "request_id"), F.col("concurrent_to") == F.col("request_id"), "left")
    metadata = metadata.groupBy(F.coalesce("via", "concurrent_to").alias("capture")).agg(F.collect_list("record").alias("metadata"))
    requests = requests.groupBy("capture").agg(F.collect_list("record").alias("requests"))
    return responses.join(requests, "capture", "full").join(metadata, "capture", "full")
