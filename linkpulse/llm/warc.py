"""Web archives (WARC) with dictionary-compressed records.

Each archive starts with a skippable Zstandard frame that holds a dictionary
built from its own records; every record is a frame of its own, so readers can
start at any record.
"""

from __future__ import annotations

import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.session import scratch_dir
from linkpulse.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32 << 10
SAMPLE_BYTES = 1 << 20         # of an archive's first records, to build its dictionary from
SAME_PAYLOAD_BYTES = 1000      # smaller payloads are stored each time
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit names its response and holds no payload."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else page["payload"]
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{page['id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": " ".join((page["url"] or "").split()),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "X-Payload-Length": len(page["payload"]),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{page['refers_to']}>", "WARC-Profile": PROFILE}
    fields["Content-Length"] = len(payload)
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + payload + b"\r\n\r\n"


def archive(records: Iterator[bytes]) -> Iterator[bytes]:
    """The bytes of an archive, part by part."""
    sample, size = [], 0
    for r in records:
        sample.append(r)
        size += len(r)
        if size >= SAMPLE_BYTES:
            break
    dictionary = None
    if len(sample) >= 16:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[:16 << 10] for r in sample], k=512, d=8)
        except zstandard.ZstdError:
            pass  # too little in common: the archive has no dictionary
    if dictionary:
        yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary.as_bytes())) + dictionary.as_bytes()
    compress = zstandard.ZstdCompressor(level=3, dict_data=dictionary).compress
    for part in (sample, records):
        for r in part:
            yield compress(r)


def read_archive(content: bytes) -> Iterator[tuple[dict, bytes]]:
    """Header fields and payload of each record."""
    source, dictionary = io.BytesIO(content), None
    if content[:4] == struct.pack("<I", DICTIONARY_MAGIC):
        size, = struct.unpack("<I", content[4:8])
        dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
        source.seek(8 + size)
    stream = io.BufferedReader(zstandard.ZstdDecompressor(dict_data=dictionary)
                               .stream_reader(source, read_across_frames=True), 1 << 18)
    while stream.readline():
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        payload = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        yield fields, payload


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html") -> None:
    """Write one archive for each partition of ``pages`` to ``folder``, which all executors reach.

    Null payloads are stored empty. Of pages with equal payloads of at least
    SAME_PAYLOAD_BYTES, the one with the greatest id is stored and the others refer to
    it; pages without an id are always stored.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    all_ = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    all_ = all_.withColumn("digest", F.sha1("payload"))
    again = (all_.where(F.length("payload") >= SAME_PAYLOAD_BYTES).groupBy("digest")
             .agg(F.max("id").alias("response"), F.min("id").alias("least")).where("least < response").drop("least"))
    refers_to = F.when(F.col("id") < F.col("response"), F.col("response"))
    rows = all_.join(again, "digest", "left").select("id", "url", "payload", "digest", refers_to.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = pyarrow.fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name = f"{path}/part-{task.partitionId():06d}.warc.zst"
        unfinished = f"{path}/_{task.taskAttemptId()}.unfinished"  # readers skip names with a leading underscore
        count = 0

        def records():
            nonlocal count
            for batch in batches:
                for i in range(batch.num_rows):
                    count += 1
                    yield record({c: batch[c][i].as_py() for c in batch.schema.names}, date)

        with store.open_output_stream(unfinished) as out:
            for part in archive(records()):
                out.write(part)
        store.move(unfinished, name)  # a repeated task replaces its archive
        yield pa.record_batch([pa.array([count])], ["records"])

    rows.mapInArrow(write, "records long").agg(F.sum("records")).collect()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all archives in ``folder``: (id, payload_bytes, payload_digest, record_type, refers_to, payload).

    Digests of stored payloads are computed anew. An empty folder gives no rows.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def page(name):
            number = name.removeprefix("<urn:page:").removesuffix(">")
            return None if number == "None" else int(number)

        names = ["id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
        for batch in batches:
            for content in batch["content"]:
                rows, size = [], 0
                for fields, payload in read_archive(content.as_py()):
                    stored = fields["WARC-Type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if stored else fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((page(fields["WARC-Record-ID"]), int(fields["X-Payload-Length"]), digest, fields["WARC-Type"],
                                 None if stored else page(fields["WARC-Refers-To"]), payload if stored else None))
                    size += len(payload)
                    if size > 8 << 20:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    files = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    return files.select("content").mapInArrow(
        parse, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and list the records read back from them."""
    folder = scratch_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    return read_archives(spark, folder).withColumnRenamed("id", "page_id").drop("payload")
