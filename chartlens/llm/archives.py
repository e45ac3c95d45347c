"""Convert legacy ARC web archives to WARC, and read WARC archives back.

Both formats are sequences of records whose headers declare the length of what
follows.  Archives are read and written by Spark's text source, in a lossless
way: records are put together again from lines by their declared lengths, so a
task needs the memory of one batch of lines and one record, however large the
archive.  Archives are compressed files, which Spark gives to one task each.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlens.llm.staging import staged

#: Fields of an ARC record's header line, by the version that the archive declares.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Smaller payloads are stored again rather than referred to.
LEAST_REVISIT = 100
WARC_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORD_SCHEMA = (
    "record_id string, target_uri string, date string, ip string, content_type string, "
    "payload_digest string, payload_bytes bigint, http_header binary, payload binary"
)
WARC_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, "
    "payload_bytes bigint, refers_to string, payload binary"
)


class ArchiveError(ValueError):
    """An archive breaks its format."""


class _Short(Exception):
    """The data so far end before ``wanted``."""

    def __init__(self, wanted: int):
        super().__init__(wanted)
        self.wanted = wanted


class _Stream:
    """The bytes of one archive, fed line by line."""

    def __init__(self, line_end: bytes):
        self.line_end = line_end
        self.parts: list[bytes] = []
        self.held = 0
        self.wanted = 0

    def feed(self, lines: list[bytes]) -> None:
        self.parts += [part for line in lines for part in (line, self.line_end)]
        self.held += sum(map(len, lines)) + len(lines) * len(self.line_end)

    def data(self) -> bytes:
        if len(self.parts) > 1:
            self.parts = [b"".join(self.parts)]
        return self.parts[0] if self.parts else b""

    def drop(self, n: int) -> None:
        rest = self.data()[n:]
        self.parts, self.held, self.wanted = [rest], len(rest), 0


def _records(batches: Iterator[pa.RecordBatch], line_end: bytes, parse: Callable) -> Iterator[dict]:
    """Records of the archives in ``batches`` of ``file, line``.

    ``parse(data, at, state)`` returns a record, or None to skip one, and where the
    next begins, or raises ``_Short``.  Each record gets its ``source``: the name of
    the archive and the record's place in it.
    """
    file, stream, state = None, _Stream(line_end), {}

    def parsed(last: bool) -> Iterator[dict]:
        if not stream.held or stream.held < stream.wanted and not last:
            return
        data, at = stream.data(), 0
        while at < len(data):
            try:
                record, end = parse(data, at, state)
            except _Short as short:
                if last and data[at:].strip():
                    raise ArchiveError(f"{file} ends within a record") from None
                stream.drop(at)
                stream.wanted = short.wanted - at
                return
            at = end
            if record is not None:
                state["place"] = state.get("place", 0) + 1
                yield record | {"source": f"{file.rsplit('/', 1)[-1]} {state['place']}"}
        stream.drop(at)

    for batch in batches:
        files, lines = batch.column(0).dictionary_encode(), batch.column(1).to_pylist()
        codes = files.indices.to_numpy()
        starts = [0, *(1 + (codes[1:] != codes[:-1]).nonzero()[0]), len(codes)]
        for a, b in zip(starts, starts[1:]):
            name = files.dictionary[int(codes[a])].as_py()
            if name != file:
                yield from parsed(True)
                file, stream, state = name, _Stream(line_end), {}
            stream.feed(lines[a:b])
            yield from parsed(False)
    yield from parsed(True)


def _parse_arc(data: bytes, at: int, state: dict) -> tuple[dict | None, int]:
    while data[at : at + 1] == b"\n":  # an empty line stands between records
        at += 1
    if at == len(data):
        return None, at
    end = data.find(b"\n", at)
    if end < 0:
        raise _Short(len(data) + 1)
    words = data[at:end].decode("utf-8", "replace").rstrip("\r").split(" ")
    first = words[0].startswith("filedesc:")
    fields = ARC_FIELDS["2" if len(words) >= 10 else "1"] if first else state.get("fields", ARC_FIELDS["1"])
    if len(words) < len(fields) or not words[-1].isdigit():
        raise ArchiveError(f"not an ARC header line: {data[at:end][:200]!r}")
    # Content types may hold blanks; the other fields are counted from both ends.
    after = len(fields) - 4
    head = dict(zip(fields[:3], words[:3])) | dict(zip(fields[4:], words[-after:])) | {"type": " ".join(words[3:-after])}
    start, size = end + 1, int(head["length"])
    if start + size > len(data):
        raise _Short(start + size)
    body = data[start : start + size]
    if first:  # describes the archive: "version reserved origin", then the names of the fields
        version = body.split(b" ", 1)[0].decode()
        if version not in ARC_FIELDS:
            raise ArchiveError(f"unknown ARC version {version!r}")
        state["fields"] = ARC_FIELDS[version]
        return None, start + size
    return head | {"body": body}, start + size


def _warc_fields(head: dict) -> dict:
    body, header = head["body"], b""
    if body.startswith(b"HTTP/") and (cut := re.search(rb"\r?\n\r?\n", body)):
        header, body = body[: cut.end()], body[cut.end() :]
    date = datetime.strptime(head["date"][:14].ljust(14, "0"), "%Y%m%d%H%M%S").replace(tzinfo=timezone.utc)
    digest = hashlib.sha256(body).hexdigest()
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{head['source']} {head['url']} {head['date']} {digest}")
    return {
        "record_id": f"<urn:uuid:{name}>", "target_uri": head["url"], "date": date.strftime("%Y-%m-%dT%H:%M:%SZ"), "ip": head["ip"],
        "content_type": head["type"], "payload_digest": digest, "payload_bytes": len(body), "http_header": header, "payload": body,
    }


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    held, room = [], size
    for row in rows:
        held.append(row)
        room -= len(row["payload"] or b"") + 500
        if room <= 0:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, room = [], size
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    return pa.schema([(n, kinds[t]) for n, t in (f.split() for f in ddl.split(", "))])


def _lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    text = spark.read.option("lineSep", line_end).text(path)
    return text.select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the compressed ARC archives under ``path``, one row each.

    The header lines follow the version that the archive's first record declares.
    ``record_id`` and ``payload_digest`` (SHA-256) are derived from the content,
    as ARC has neither.  A stored HTTP header is split from the payload.
    """
    return _lines(spark, path, "\n").mapInArrow(
        lambda batches: _batches(map(_warc_fields, _records(batches, b"\n", _parse_arc)), _arrow(RECORD_SCHEMA)), RECORD_SCHEMA
    )


def _header(*fields: tuple[str, Column | str]) -> Column:
    """Header lines; a field whose value is null is left out."""
    lines = [F.concat(F.lit(f"{name}: "), F.lit(value) if isinstance(value, str) else value, F.lit("\r\n")) for name, value in fields]
    return F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(line, F.lit("")) for line in lines], F.lit("\r\n"))


def arc_to_warc(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Convert the ARC archives under ``source`` to WARC archives under ``target``.

    Of records with equal payloads of at least ``LEAST_REVISIT`` bytes, the first by
    ``order`` (capture date and address by default) keeps the payload as a
    ``response``; the others become ``revisit`` records that refer to it.  A folder
    without archives gives one without records.
    """
    records = read_arc(spark, source).withColumn("place", F.struct(order if order is not None else F.struct("date", "target_uri"), "record_id"))
    small = F.col("payload_bytes") < LEAST_REVISIT
    # The first of each payload: grouped without the payloads, partly before the exchange.
    firsts = staged(
        records.where(~small).groupBy("payload_digest").agg(
            F.min(F.struct("place", "record_id", "target_uri", "date")).alias("first"), F.count(F.lit(1)).alias("copies"),
        ).where("copies > 1").select(F.col("payload_digest").alias("digest"), "first"), "first-records",
    )
    joined = records.join(firsts, (records["payload_digest"] == firsts["digest"]) & ~small, "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    block = F.when(revisit, F.col("http_header")).otherwise(F.concat("http_header", "payload"))
    http = F.length("http_header") > 0
    header = _header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", F.col("record_id")),
        ("WARC-Date", F.col("date")), ("WARC-Target-URI", F.col("target_uri")), ("WARC-IP-Address", F.nullif("ip", F.lit("-"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")), ("X-Payload-Length", F.col("payload_bytes").cast("string")),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)), ("WARC-Refers-To", F.when(revisit, F.col("first.record_id"))),
        ("WARC-Refers-To-Target-URI", F.when(revisit, F.col("first.target_uri"))), ("WARC-Refers-To-Date", F.when(revisit, F.col("first.date"))),
        ("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("content_type"))),
        ("Content-Length", F.length(block).cast("string")),
    )
    # The text source adds the two line ends that close a record.
    text = F.concat(header.cast("binary"), block).cast("string").alias("value")
    joined.select(text).write.option("lineSep", WARC_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(target)


def _parse_warc(data: bytes, at: int, state: dict) -> tuple[dict | None, int]:
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise _Short(len(data) + 1)
    version, *lines = data[at:end].decode("utf-8", "replace").split("\r\n")
    if not version.startswith("WARC/"):
        raise ArchiveError(f"not a WARC record: {data[at : at + 200]!r}")
    head = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    start, size = end + 4, int(head["content-length"])
    if start + size + 4 > len(data):
        raise _Short(start + size + 4)
    return head | {"block": data[start : start + size]}, start + size + 4


def _warc_row(head: dict) -> dict:
    payload, digest = head["block"], head.get("warc-payload-digest", "").removeprefix("sha256:")
    if head.get("content-type", "").startswith("application/http") and (cut := re.search(rb"\r?\n\r?\n", payload)):
        payload = payload[cut.end() :]
    if head["warc-type"] == "revisit":
        payload, size = None, int(head.get("x-payload-length", 0))
    else:
        size = len(payload)
        if hashlib.sha256(payload).hexdigest() != digest:
            raise ArchiveError(f"the payload of {head['warc-record-id']} does not match its digest")
    return {
        "record_id": head["warc-record-id"], "record_type": head["warc-type"], "target_uri": head.get("warc-target-uri"), "date": head["warc-date"],
        "payload_digest": digest, "payload_bytes": size, "refers_to": head.get("warc-refers-to-target-uri"), "payload": payload,
    }


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records of the compressed WARC archives under ``path``, one row each.

    Payloads are checked against their digests.  ``refers_to`` is the address of
    the record that a revisit refers to, and its own ``payload`` is null.  Without
    ``payloads``, they are checked but not returned.
    """
    keep = (lambda row: row) if payloads else (lambda row: row | {"payload": None})
    return _lines(spark, path, WARC_END).mapInArrow(
        lambda batches: _batches((keep(_warc_row(r)) for r in _records(batches, WARC_END.encode(), _parse_warc)), _arrow(WARC_SCHEMA)), WARC_SCHEMA
    )
