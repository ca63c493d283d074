"""WARC archives as a Spark data source, and the job that archives pages with repeated payloads stored once.

Every record is a gzip member of its own, whose header tells the member's
length (the extra field ``sl``).  A reader therefore unpacks no more than a
record's headers to judge it, and jumps over payloads that nobody asked for.
Members without that field, as other programs write them, are read as well.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from rechargescope.llm.shared import stored
from rechargescope.session import run_dir

#: Payloads shorter than this are archived in full each time.
SHORTEST_REVISIT = 100
SCHEMA = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
_HEAD = struct.Struct("<4BI2BH2sH2I")
_END = b"\r\n\r\n"


def pack_record(record: dict) -> bytes:
    """One record as a gzip member. A revisit has the headers of its response but no payload."""
    payload = record["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}\r\n\r\n".encode()
    block = http + payload
    # A line break inside a value would end its header.
    lines = [f"{name}: {re.sub('[\r\n]+', ' ', str(record[key]))}" for key, name in HEADERS.items() if record[key] is not None]
    if record["record_type"] == "revisit":
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    head = "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"])
    plain = head.encode() + _END + block + _END
    packer = zlib.compressobj(4, zlib.DEFLATED, -15)
    packed = packer.compress(plain) + packer.flush()
    return (_HEAD.pack(0x1F, 0x8B, 8, 4, 0, 0, 255, 12, b"sl", 8, len(packed), len(plain) & 0xFFFFFFFF)
            + packed + struct.pack("<2I", zlib.crc32(plain), len(plain) & 0xFFFFFFFF))


def _headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


def read_records(file, wanted: dict[str, set], with_payload: bool) -> Iterator[dict]:
    """Records whose headers hold one of the wanted values; payloads are unpacked for these only, if at all."""
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        start = file.read(_HEAD.size)
        skip = len(start) == _HEAD.size and start[3] == 4 and start[12:14] == b"sl"
        # 31 as window size reads a whole gzip member, -15 the bare data behind a header that is known.
        unpacker = zlib.decompressobj(-15 if skip else 31)
        following = at + _HEAD.size + _HEAD.unpack(start)[10] + 8 if skip else None
        plain, more = b"", b"" if skip else start

        def unpack(until: int | None) -> None:
            """Go on until so many plain bytes are there, or the headers' end for None."""
            nonlocal plain, more
            parts, have = [plain], len(plain)
            while not unpacker.eof and (have < until if until is not None else _END not in parts[-1]):
                more = more or file.read(1 << 13 if until is None else 1 << 18)
                if not more:
                    raise ValueError(f"the archive ends within the record at byte {at}")
                parts.append(unpacker.decompress(more, 1 << 22))
                have += len(parts[-1])
                more = unpacker.unconsumed_tail
                if until is None:
                    parts = [b"".join(parts)]
            plain = b"".join(parts)

        unpack(None)
        head, _, _ = plain.partition(_END)
        headers = _headers(head)
        record = {key: headers.get(name.lower()) for key, name in HEADERS.items()}
        fits = all(record[key] in values for key, values in wanted.items())
        length = len(head) + len(_END) + int(headers.get("content-length", 0))
        if fits:
            # The block's own HTTP headers are short; they tell the payload's full length even for a revisit.
            while _END not in plain[len(head) + len(_END) : length] and len(plain) < length and not unpacker.eof:
                unpack(min(length, len(plain) + 4096))
            if with_payload:
                unpack(length)
            block = plain[len(head) + len(_END) : length]
            http, _, payload = block.partition(_END) if block.startswith(b"HTTP/") else (b"", b"", block)
            told = _headers(http).get("content-length")
            record["payload_bytes"] = int(told) if told is not None else length - len(head) - len(_END)
            record["payload"] = payload if with_payload and record["record_type"] != "revisit" else None
            yield record
        if following is None:
            while not unpacker.eof:
                unpack(len(plain) + (1 << 20))
                plain = b""
            following = file.tell() - len(unpacker.unused_data)
        at = following


@dataclass
class ArchiveFiles(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Files are dealt out by size; filters on header columns are applied while headers are read."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.split_bytes = int(options.get("splitbytes", 64 << 20))
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            name = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if isinstance(f, EqualTo | In) and name in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and name in self.wanted):
                yield f

    def partitions(self) -> list[ArchiveFiles]:
        store, folder = fs.FileSystem.from_uri(self.path)
        found = [x for x in store.get_file_info(fs.FileSelector(folder)) if x.path.endswith(".warc.gz") and x.size]
        out, room = [], 0
        for x in sorted(found, key=lambda x: -x.size):
            if x.size > room:
                out.append(ArchiveFiles([]))
                room = self.split_bytes
            out[-1].paths.append(x.path)
            room -= x.size
        return out or [ArchiveFiles([])]

    def read(self, partition: ArchiveFiles) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in (x.split()[0] for x in SCHEMA.split(", "))])
        store, _ = fs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as file:
                for record in read_records(file, self.wanted, self.with_payload):
                    rows.append(record)
                    held += len(record["payload"] or b"") + 500
                    if held > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Each task writes one file; files appear in the folder only once all tasks have ended well."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, folder = fs.FileSystem.from_uri(self.path)
        store.create_dir(f"{folder}/_unfinished", recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{folder}/_unfinished/{name}", compression=None) as out:
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(pack_record(batch.slice(i, 1).to_pylist()[0]))
        return Written([name])

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = fs.FileSystem.from_uri(self.path)
        for name in (n for m in messages if m for n in m.names):
            store.move(f"{folder}/_unfinished/{name}", f"{folder}/{name}")


class WarcDataSource(DataSource):
    """``format("warc")``. Options: path, payload (``false`` leaves payloads packed), splitBytes."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all ``.warc.gz`` files of a folder."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archive(pages: DataFrame, path: str, shortest_revisit: int = SHORTEST_REVISIT) -> None:
    """Archive every page's html once per distinct payload.

    Of pages with equal payloads of ``shortest_revisit`` bytes or more, the one
    with the smallest page_id becomes a response; the others become revisits
    that refer to it and hold no payload.  A null html is an empty payload.
    Repeated rows of that smallest page_id are a response each.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digests = stored(pages.select("page_id", F.unhex(F.sha2(payload, 256)).alias("digest"), F.length(payload).alias("bytes")), "payload_digests")
    first = digests.where(F.col("bytes") >= shortest_revisit).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("hex")).withColumn("digest", F.unhex("hex"))
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))
    records = rows.select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), name(F.col("page_id")).alias("record_id"),
        F.col("url").alias("target_uri"), F.when(revisit, name(F.col("first"))).alias("refers_to"),
        F.concat(F.lit("sha256:"), "hex").alias("payload_digest"), F.length("payload").cast("long").alias("payload_bytes"),
        F.when(~revisit, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """page_id, payload_bytes, payload_digest, record_type and refers_to of every record of an archive of pages.

    A response's length and digest are taken from the payload that was read
    back; a revisit's come from its headers, without unpacking anything else.
    """
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    responses = read_archive(spark, path).where("record_type = 'response'").withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "payload_bytes", F.length("payload").cast("long"))
    revisits = read_archive(spark, path, payload=False).where("record_type = 'revisit'").withColumn(
        "payload_digest", F.substring_index("payload_digest", ":", -1))
    return responses.unionByName(revisits).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write pages into an archive in the shared folder and return what reading it back finds."""
    path = run_dir(pages.sparkSession, "warc")
    write_archive(pages, path)
    return archived_pages(pages.sparkSession, path)
