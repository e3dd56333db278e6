"""Convert legacy ARC web archives to WARC.

An ARC file starts with a version block, and the fields of all later header
lines depend on the version it declares; files joined end to end may change it
midway. Content is cut by declared lengths only. WARC records then get what ARC
lacks: an identifier made from the record's own fields, so reruns agree, an ISO
timestamp, a type and digests. A payload that an earlier record already has
becomes a revisit, which refers to that record instead of repeating it.

Spark's own text and binary sources write and read the files, on any store. A
file is read as a whole, so it should hold no more than a few hundred MB.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a header line, by the version that the archive declares.
ARC_FIELDS = {
    b"1": ("url", "ip", "archived", "content_type", "length"),
    b"2": ("url", "ip", "archived", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}

#: Payloads with fewer bytes are never replaced by a revisit.
LEAST_REVISIT = 100

#: Records in a batch.
BATCH = 64

END = "\r\n\r\n"


def _plain(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def arc_records(data: bytes) -> Iterator[tuple]:
    """URL, IP address, time, content type and content of each record of an ARC file."""
    fields, position = ARC_FIELDS[b"1"], 0
    while position < len(data):
        end = data.find(b"\n", position)
        line = data[position : end if end >= 0 else len(data)]
        position += len(line) + 1
        if not line.strip():
            continue
        values = line.rstrip(b"\r").split(b" ")
        length = int(values[-1])
        content = data[position : position + length]
        if len(content) < length:
            raise ValueError(f"an ARC record declares {length} bytes and has {len(content)}")
        position += length
        if line.startswith(b"filedesc:"):
            fields = ARC_FIELDS[content.split(b" ", 1)[0]]
            continue
        if len(values) != len(fields):
            raise ValueError(f"an ARC header line has {len(values)} fields; its version has {len(fields)}")
        found = dict(zip(fields, values))
        yield *(found[k].decode("utf-8", "replace") for k in ("url", "ip", "archived", "content_type")), content


def warc_records(data: bytes) -> Iterator[tuple]:
    """Header fields (names in lower case) and block of each record of a WARC file."""
    position = 0
    while position < len(data):
        end = data.index(b"\r\n\r\n", position)
        lines = data[position:end].decode("utf-8", "replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + 4
        position = start + int(fields["content-length"])
        yield fields, data[start:position]
        position += 4


def _read(spark: SparkSession, path: str, rows, names: list[str], types: list[pa.DataType], schema: str) -> DataFrame:
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                held = []
                for row in rows(_plain(content.as_py())):
                    held.append(row)
                    if len(held) == BATCH:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the ARC files in a folder: ``url``, ``ip``, ``archived``, ``content_type``, ``block``."""
    names = ["url", "ip", "archived", "content_type", "block"]
    return _read(spark, path, arc_records, names, [pa.string()] * 4 + [pa.binary()], "url string, ip string, archived string, content_type string, block binary")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in a folder: ``fields``, a map with names in lower case, and ``block``."""
    rows = lambda data: ((list(f.items()), b) for f, b in warc_records(data))
    return _read(spark, path, rows, ["fields", "block"], [pa.map_(pa.string(), pa.string()), pa.binary()], "fields map<string,string>, block binary")


def http_parts(block: Column) -> tuple[Column, Column]:
    """The head of an HTTP message with its empty line, and the payload after it."""
    head = F.locate(END, block.cast("string")) + len(END) - 1
    # Bytes, not characters: the head is ASCII, so both count alike up to its end.
    return F.substring(block, F.lit(1), head), F.substring(block, head + 1, F.octet_length(block))


def to_warc(records: DataFrame, order: Column) -> DataFrame:
    """ARC records as WARC ones: ``fields``, an array of header lines, and ``block``.

    ``order`` is a whole number; of records with equal payloads, that with the smallest is
    kept in full. Records other than HTTP responses have no head and are resources.
    """
    is_http = F.col("url").rlike("^https?:") & F.col("block").cast("string").startswith("HTTP/")
    head, payload = http_parts(F.col("block"))
    nothing = F.lit(b"")
    rows = records.select("url", "ip", "archived", "content_type", order.alias("place"), is_http.alias("is_http"), F.when(is_http, head).otherwise(nothing).alias("head"), F.when(is_http, payload).otherwise(F.col("block")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    name = F.sha2(F.concat_ws(" ", "url", "archived", F.col("place").cast("string"), "digest"), 256)
    groups = [F.substring(name, start, n) for start, n in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))]
    rows = rows.withColumn("record_id", F.concat(F.lit("<urn:uuid:"), groups[0], F.lit("-"), groups[1], F.lit("-8"), groups[2], F.lit("-a"), groups[3], F.lit("-"), groups[4], F.lit(">")))
    copied = rows.where(F.col("is_http") & (F.octet_length("payload") >= LEAST_REVISIT))
    first = copied.groupBy("digest").agg(F.min(F.struct("place", "record_id"))["record_id"].alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(first, "digest", "left")
    revisit = F.col("is_http") & F.col("first_id").isNotNull() & (F.col("first_id") != F.col("record_id"))
    day = F.regexp_replace(F.rpad("archived", 14, "0"), r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    kind = F.when(revisit, "revisit").when(F.col("is_http"), "response").otherwise("resource")
    line = lambda label, value: F.concat(F.lit(f"{label}: "), value)
    fields = F.array_compact(
        F.array(
            line("WARC-Type", kind),
            line("WARC-Record-ID", F.col("record_id")),
            line("WARC-Date", day),
            line("WARC-Target-URI", F.col("url")),
            line("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
            line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
            F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
            F.when(revisit, line("WARC-Refers-To", F.col("first_id"))),
            line("Content-Type", F.when(F.col("is_http"), "application/http;msgtype=response").otherwise(F.col("content_type"))),
            line("Content-Length", F.octet_length(block).cast("string")),
        )
    )
    return rows.select(fields.alias("fields"), block.alias("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records to compressed files in a new folder.

    Two line ends follow each record, so they serve as Spark's line separator.
    """
    head = F.concat(F.lit("WARC/1.0\r\n"), F.array_join("fields", "\r\n"), F.lit(END))
    text = F.concat(head.cast("binary"), "block").cast("string")
    records.select(text.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)
