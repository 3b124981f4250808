"""WARC archives as a Spark data source, and archiving pages without storing equal payloads twice.

`read_warc(spark, path)` reads folders of `.warc` and `.warc.gz` files: files are planned into
partitions of bounded size, filters on record type and other headers are evaluated as soon as a record's
headers are parsed, and the payloads of other records are skipped. Records are written one gzip member
each, so other WARC tools read them too.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In,
                                    InputPartition, IsNotNull, StringStartsWith, WriterCommitMessage)

#: Header of each text column, in the order of the columns.
HEADERS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "target_uri": "WARC-Target-URI",
    "record_date": "WARC-Date",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload binary"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PARTITION_BYTES = 128 << 20
BATCH_BYTES = 8 << 20


def record_bytes(headers: dict[str, str | None], payload: bytes | None) -> bytes:
    """One WARC record; a null payload leaves only the HTTP head."""
    block = HTTP + (payload or b"")
    lines = ["WARC/1.1", *(f"{HEADERS[c]}: {v}" for c, v in headers.items() if v is not None),
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    name: str


class WarcWriter(DataSourceArrowWriter):
    """Each task writes a file under a temporary name; the commit gives the winners their final names."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(folder)
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as file:
            for batch in iterator:
                for row in batch.to_pylist():
                    payload = row.pop("payload")
                    file.write(gzip.compress(record_bytes(row, payload), 4))
        return Written(name)

    def commit(self, messages: Sequence[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.move(f"{folder}/_{message.name}", f"{folder}/{message.name}")

    def abort(self, messages: Sequence[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for message in filter(None, messages):
            store.delete_file(f"{folder}/_{message.name}")


@dataclass
class Files(InputPartition):
    names: list[str]


class WarcReader(DataSourceReader):
    """Reads records whose headers pass the pushed filters; payloads only with the option `payload`."""

    def __init__(self, path: str, payload: bool):
        self.path, self.payload = path, payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        kinds = {EqualTo: "is", In: "in", IsNotNull: "known", StringStartsWith: "starts"}
        for f in filters:
            if type(f) in kinds and f.attribute[0] in HEADERS:
                self.tests.append((f.attribute[0], kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> Sequence[Files]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = [f for f in store.get_file_info(fs.FileSelector(folder, recursive=True))
                 if f.base_name.endswith((".warc", ".warc.gz")) and not f.base_name.startswith(("_", "."))]
        planned, size = [Files([])], 0
        for f in sorted(found, key=lambda f: f.path):
            if planned[-1].names and size + f.size > PARTITION_BYTES:
                planned.append(Files([]))
                size = 0
            planned[-1].names.append(f.path)
            size += f.size
        return planned

    def wanted(self, headers: dict[str, str | None]) -> bool:
        for column, kind, value in self.tests:
            own = headers[column]
            if own is None or not {"is": lambda: own == value, "in": lambda: own in value, "known": lambda: True,
                                   "starts": lambda: own.startswith(value)}[kind]():
                return False
        return True

    def records(self, file) -> Iterator[tuple[dict[str, str | None], bytes | None]]:
        columns = {h.lower(): c for c, h in HEADERS.items()}
        while line := file.readline():
            if not line.strip():
                continue
            headers, length, is_http = dict.fromkeys(HEADERS), 0, False
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                name, value = name.strip().lower(), value.strip()
                if name in columns:
                    headers[columns[name]] = value
                elif name == "content-length":
                    length = int(value)
                elif name == "content-type":
                    is_http = value.startswith("application/http")
            if not self.wanted(headers):
                file.seek(length, io.SEEK_CUR)
            elif not self.payload or headers["record_type"] == "revisit":
                file.seek(length, io.SEEK_CUR)
                yield headers, None
            else:
                block = file.read(length)
                yield headers, block.partition(b"\r\n\r\n")[2] if is_http else block

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([*((c, pa.string()) for c in HEADERS), ("payload", pa.binary())])
        rows, size = [], 0
        for name in partition.names:
            with store.open_input_file(name) as raw:
                for headers, payload in self.records(gzip.open(raw) if name.endswith(".gz") else io.BufferedReader(raw)):
                    rows.append(headers | {"payload": payload})
                    size += 500 + len(payload or b"")
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


class WarcSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only added to; write to a new folder instead")
        return WarcWriter(self.options["path"])


def read_warc(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records under `path`; header values are text, revisits have no payload.

    Turns on filter pushdown for Python data sources in this session.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base 32, as WARC headers have it."""
    digest = F.sha1(payload)
    fifths = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fifths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_pages(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Writes every page (page_id, url, html) to the new folder `path`.

    Of equal payloads of at least `least_bytes`, the page with the smallest id is stored as a response
    and the others revisit it. Null html is an empty payload; pages without an id are stored as they are.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"))
    ids = rows.where((F.octet_length("payload") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    again = ids.join(firsts, "digest").where("page_id != first").select("page_id", "digest", "first").distinct()
    name = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    is_again = F.col("first").isNotNull()
    pages.sparkSession.dataSource.register(WarcSource)
    (rows.join(again, ["page_id", "digest"], "left").select(
        name("page_id").alias("record_id"),
        F.when(is_again, "revisit").otherwise("response").alias("record_type"),
        F.regexp_replace("url", r"[\x00-\x1F]", "").alias("target_uri"),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("record_date"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        name("first").alias("refers_to"),
        F.octet_length("payload").cast("string").alias("payload_length"),
        F.when(~is_again, F.col("payload")).alias("payload"))
     .write.format("warc").mode("append").save(path))


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives under `path` say about every page, digests and sizes taken from stored payloads."""
    page = lambda c: F.regexp_extract(c, "^<urn:page:(.*)>$", 1).cast("long")
    stored = F.col("payload").isNotNull()
    return read_warc(spark, path).where(F.col("record_type").isin("response", "revisit")).select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, base32_sha1(F.col("payload"))).otherwise(F.substring_index("payload_digest", ":", -1))
        .alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
