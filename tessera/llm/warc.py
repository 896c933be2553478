"""Web captures as WARC 1.1 archives: a file format for Spark, and whole transactions put together from single records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from tessera.session import fresh_path, shared_dir
from tessera.sources.files import filesystem, load_table

FORMAT = "warc"
VERSION = b"WARC/1.1"

#: One record. ``fields`` are all named fields of its head, names in lower case, repeated ones joined by a comma.
#: ``http_head`` is the head of the HTTP message it holds, null for other content.
RECORD = "record_id string, record_type string, concurrent_to array<string>, fields map<string, string>, http_head string, payload binary"

#: Archives are closed beyond this size, so that later readers get files of even size.
_FILE_BYTES = 1 << 30


def read_records(stream) -> Iterator[tuple]:
    """The records of an open, unpacked archive as rows of ``RECORD``, one at a time."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError("no record begins where one should")
        fields: dict[str, str] = {}
        links, name = [], None
        while text := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
            if text[0] in " \t" and name:
                fields[name] += " " + text.strip()
                continue
            name, _, value = text.partition(":")
            name, value = name.strip().lower(), value.strip()
            if name == "warc-concurrent-to":
                links.append(value)
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        block = stream.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]):
            raise ValueError("a record is cut short")
        head = None
        if fields.get("content-type", "").startswith("application/http"):
            head, _, block = block.partition(b"\r\n\r\n")
            head = head.decode("utf-8", "replace")
        yield fields.get("warc-record-id"), fields.get("warc-type"), links, fields, head, block


def record_bytes(record_type: str, fields: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, as archives keep them. Fields without a value are left out."""
    lines = [VERSION, f"WARC-Type: {record_type}".encode()]
    lines += [f"{name}: {' '.join(str(value).split())}".encode() for name, value in fields.items() if value is not None]
    lines += [f"Content-Length: {len(block)}".encode(), b"", b""]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(b"\r\n".join(lines)) + pack.compress(block) + pack.compress(b"\r\n\r\n") + pack.flush()


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def transaction(capture_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """Request, response (or revisit) and metadata of one capture, tied together by concurrent-to fields."""
    response = f"<urn:capture:{capture_id}:response>"
    shared = {"WARC-Date": date, "WARC-Target-URI": url}
    host, path = re.match(r"(?:[^:/?#]+://)?([^/?#]*)(.*)", " ".join((url or "").split())).groups()
    request = f"GET {path or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    # A revisit keeps the response's head, whose length still tells how long the payload was.
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    answer = {"WARC-Record-ID": response, **shared, "Content-Type": "application/http; msgtype=response",
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is None:
        answered = record_bytes("response", answer, head + payload)
    else:
        answer |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "WARC-Refers-To": f"<urn:capture:{refers_to}:response>"}
        answered = record_bytes("revisit", answer, head)
    linked = {**shared, "WARC-Concurrent-To": response}
    return b"".join([
        record_bytes("request", {"WARC-Record-ID": f"<urn:capture:{capture_id}:request>", **linked,
                                 "Content-Type": "application/http; msgtype=request"}, request),
        answered,
        record_bytes("metadata", {"WARC-Record-ID": f"<urn:capture:{capture_id}:metadata>", **linked,
                                  "Content-Type": "application/warc-fields"}, f"capture-id: {capture_id}\r\n".encode())])


@dataclass
class _Written(WriterCommitMessage):
    files: list


class _Writer(DataSourceWriter):
    """Writes each task's captures to files of its own; only files named at the commit are read later."""

    def __init__(self, path: str, schema: StructType, date: str, run: str):
        self.path, self.names, self.date, self.run = path, schema.fieldNames(), date, run

    def write(self, rows):
        fs, base = filesystem(self.path)
        fs.create_dir(base, recursive=True)
        files, out, size = [], None, 0
        for row in rows:
            row = dict(zip(self.names, row))
            if out is None or size >= _FILE_BYTES:
                if out is not None:
                    out.close()
                files.append(f"captures-{self.run}-{uuid.uuid4().hex[:12]}.warc.gz")
                out, size = fs.open_output_stream(os.path.join(base, files[-1]), compression=None), 0
            some = transaction(row["capture_id"], row["url"], bytes(row["payload"] or b""), row["refers_to"], self.date)
            out.write(some)
            size += len(some)
        if out is not None:
            out.close()
        return _Written(files)

    def commit(self, messages):
        fs, base = filesystem(self.path)
        fs.create_dir(base, recursive=True)
        with fs.open_output_stream(os.path.join(base, f"_files-{self.run}")) as out:
            out.write("\n".join(f for m in messages if m for f in m.files).encode())

    def abort(self, messages):
        """Files of a failed run stay; no list names them, so they are never read."""


@dataclass
class _File(InputPartition):
    path: str


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self):
        import pyarrow.fs as pafs

        fs, base = filesystem(self.path)
        if fs.get_file_info(base).type == pafs.FileType.File:
            return [_File(base)]
        found = [f.path for f in fs.get_file_info(pafs.FileSelector(base))]
        lists = [f for f in found if os.path.basename(f).startswith("_files-")]
        if lists:
            found = [os.path.join(base, n) for f in lists for n in fs.open_input_file(f).read().decode().split("\n") if n]
        return [_File(f) for f in sorted(found) if f.endswith((".warc", ".warc.gz"))]

    def read(self, partition):
        if partition is None:
            return
        fs, _ = filesystem(self.path)
        with fs.open_input_stream(partition.path, compression=None) as stored, io.BufferedReader(stored, 1 << 20) as packed:
            yield from read_records(gzip.GzipFile(fileobj=packed) if partition.path.endswith(".gz") else packed)


class WarcDataSource(DataSource):
    """``spark.read.format("warc")`` gives rows of ``RECORD``; writing takes the columns of ``write_captures``."""

    @classmethod
    def name(cls):
        return FORMAT

    def schema(self):
        return RECORD

    def _path(self) -> str:
        path = self.options["path"].removeprefix("file:")
        return path if "://" in path else os.path.abspath(path)

    def reader(self, schema: StructType):
        return _Reader(self._path())

    def writer(self, schema: StructType, overwrite: bool):
        return _Writer(self._path(), schema, self.options["date"], uuid.uuid4().hex[:8])


def write_captures(captures: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write ``capture_id``, ``url`` and ``payload`` (binary) of every row as a transaction of three records.

    Of captures with equal payloads of at least ``min_revisit_bytes`` bytes,
    that with the smallest id is stored as response; the others become revisits
    that refer to it. Smaller ones are all responses. A null payload is empty,
    a null url is left out. ``capture_id`` should be unique; rows that repeat it
    are stored alike, and a missing one is written as an empty id. Other columns are ignored.
    ``date`` (ISO 8601) is the WARC-Date of the records.
    """
    shared_dir(captures.sparkSession)
    captures = captures.select("capture_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    key = F.struct(F.sha1("payload").alias("sha1"), F.octet_length("payload").alias("size"))
    repeated = captures.select("capture_id", key.alias("key")).filter(F.col("key.size") >= min_revisit_bytes)
    repeated = repeated.groupBy("key").agg(F.min("capture_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    # Stored first, so that the join below sees its size and can split a payload that very many captures share.
    repeated = repeated.select("key.*", "first").checkpoint()
    rows = captures.withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")}).join(repeated, ["sha1", "size"], "left")
    refers_to = F.when(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("capture_id")), F.col("first").cast("string"))
    rows = rows.select(F.coalesce(F.col("capture_id").cast("string"), F.lit("")).alias("capture_id"), "url", "payload", refers_to.alias("refers_to"))
    captures.sparkSession.dataSource.register(WarcDataSource)
    rows.write.format(FORMAT).mode("append").option("date", date).save(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive file, or of all archives in a folder: rows of ``RECORD``. Each file is one task."""
    spark.dataSource.register(WarcDataSource)
    return spark.read.format(FORMAT).load(path)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id``, ``response``, ``request`` and ``metadata``.

    ``response`` is the response or revisit record. Its request and its
    metadata are found through concurrent-to identifiers, whichever record of
    the transaction holds them: two records belong together if one names the
    other or both name the same third. ``request`` is null if there is none;
    ``metadata`` is an array of all that belong to it, ordered by id, null if there is none.
    Other kinds of records, and requests without a response, give no row.
    """
    shared_dir(records.sparkSession)
    is_answer = F.col("record_type").isin("response", "revisit")
    # Responses are joined by their ids alone; their payloads move once, in the last join.
    parts = records.filter(F.col("record_type").isin("response", "revisit", "request", "metadata")).select(
        "record_id", is_answer.alias("is_answer"), F.explode(F.array_distinct(F.concat(F.array("record_id"), "concurrent_to"))).alias("name"),
        F.when(~is_answer, F.struct("record_id", "record_type", F.map_entries("fields").alias("fields"), "http_head", "payload")).alias("part")).checkpoint()
    answers = parts.filter("is_answer").select("name", F.col("record_id").alias("answer")).distinct()
    linked = parts.filter("NOT is_answer").select("name", "part").join(answers, "name")
    by_answer = linked.groupBy("answer").agg(F.sort_array(F.collect_set("part")).alias("parts"))

    def of_type(kind: str):
        return F.transform(F.filter("parts", lambda r: r["record_type"] == kind), lambda r: F.struct(
            r["record_id"].alias("record_id"), F.map_from_entries(r["fields"]).alias("fields"), r["http_head"].alias("http_head"), r["payload"].alias("payload")))

    by_answer = by_answer.select(F.col("answer").alias("record_id"), F.get(of_type("request"), 0).alias("request"), of_type("metadata").alias("metadata"))
    response = F.struct("record_type", "fields", "http_head", "payload").alias("response")
    return records.filter(is_answer).select("record_id", response).join(by_answer, "record_id", "left").select(
        "record_id", "response", "request", "metadata")


def base32_sha1(value: Column) -> Column:
    """SHA-1 in upper-case base32: every five hex digits make four digits to base 32."""
    groups = F.transform(F.sequence(F.lit(1), F.lit(36), F.lit(5)), lambda i: F.lpad(F.conv(F.substring(F.sha1(value), i, F.lit(5)), 16, 32), 4, "0"))
    return F.translate(F.array_join(groups, ""), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def capture_summary(captures: DataFrame) -> DataFrame:
    """What ``write_captures`` stored, without the payloads: ``capture_id, payload_bytes, payload_digest, record_type, refers_to``.

    Takes rows of ``assemble``. Length and digest of a response are those of its
    payload. A revisit has none; its HTTP head and its fields tell those of the
    payload that it shares with the response ``refers_to``.
    """
    response, is_revisit = F.col("response"), F.col("response.record_type") == "revisit"
    stated = F.regexp_extract(response["http_head"], r"(?im)^content-length: *(\d+)", 1).cast("long")
    named = F.regexp_extract(F.decode(F.get("metadata", 0)["payload"], "utf-8"), r"(?m)^capture-id: (.*?)\r?$", 1)
    return captures.select(
        named.alias("capture_id"),
        F.when(is_revisit, stated).otherwise(F.octet_length(response["payload"])).cast("long").alias("payload_bytes"),
        F.when(is_revisit, F.regexp_replace(response["fields"]["warc-payload-digest"], "^sha1:", ""))
        .otherwise(base32_sha1(response["payload"])).alias("payload_digest"),
        response["record_type"].alias("record_type"),
        F.when(is_revisit, F.regexp_extract(response["fields"]["warc-refers-to"], "^<urn:capture:(.*):response>$", 1)).alias("refers_to"))


def run_archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole ``pages`` table as archives, read these back and describe every capture: ``page_id`` and ``capture_summary``."""
    pages, path = load_table(spark, data_dir, "pages"), fresh_path(spark, "captures")
    write_captures(pages.select(F.col("page_id").alias("capture_id"), "url", F.col("html").cast("binary").alias("payload")), path, "2025-03-01T00:00:00Z")
    found = capture_summary(assemble(read_warc(spark, path)))
    return found.select(F.col("capture_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))
