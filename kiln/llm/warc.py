"""WARC archives: writing captures, reading records, and assembling transactions.

A capture becomes a response (or a revisit of an equal payload), a request and
a metadata record, tied by concurrent-to identifiers. Archives are standard
``.warc.gz`` files with one gzip member per record, written and read as
streams, so a task holds one record at a time. They may lie in any store that
pyarrow's file systems reach.
"""

from __future__ import annotations

import base64
import gzip
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.storage import stored
from kiln.session import new_output_dir
from kiln.sources.tables import read_table

END = b"\r\n"
RECORD = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def _headers(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(" ".join(line.split("\n")).replace("\r", " ") if "\n" in line else line for line in lines).encode() + END + END


def _record(kind: str, record_id: str, block: bytes, media: str, date: str, **fields: str | None) -> bytes:
    named = {k.replace("_", "-"): v for k, v in fields.items()}
    return _headers("WARC/1.1", {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, **named,
                                 "Content-Type": media, "Content-Length": len(block)}) + block + END + END


def capture_records(capture_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                    date: str) -> Iterator[bytes]:
    """The three records of one capture. A revisit keeps the HTTP header, which tells the payload's length."""
    target = " ".join((url or "").split()) or None
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    named = {"WARC_Target_URI": target, "WARC_Payload_Digest": f"sha1:{digest}"}
    if refers_to is None:
        yield _record("response", capture_id, http + payload, "application/http;msgtype=response", date, **named)
    else:
        yield _record("revisit", capture_id, http, "application/http;msgtype=response", date, **named,
                      WARC_Refers_To=f"<{refers_to}>",
                      WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    tied = {"WARC_Target_URI": target, "WARC_Concurrent_To": f"<{capture_id}>"}
    try:
        parts = urlsplit(target or "")
        host, path = parts.netloc, parts.path or "/"
    except ValueError:
        host, path = "", "/"
    yield _record("request", f"{capture_id}:request", _headers(f"GET {path} HTTP/1.1", {"Host": host}),
                  "application/http;msgtype=request", date, **tied)
    yield _record("metadata", f"{capture_id}:metadata", _headers("charset-detected: utf-8", {}), "application/warc-fields", date, **tied)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with the store that Spark finds it in, so that tasks write where Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    full = place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()
    return full.replace("file:/", "file:///", 1) if re.match("file:/[^/]", full) else full


def write_archives(captures: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write ``capture_id``, ``url``, ``payload``, ``digest``, ``refers_to``; return ``path`` and ``captures`` of each archive.

    Every attempt of a task writes a file of its own, and only the files in the
    returned table count, so a lost or repeated task leaves no partial or
    doubled archive in it.
    """
    folder = full_path(captures.sparkSession, folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        name, n = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for row in batch.itertuples(index=False):
                    n += 1
                    for record in capture_records(row.capture_id, row.url, bytes(row.payload), row.digest, row.refers_to, date):
                        out.write(gzip.compress(record, 4, mtime=0))
        yield pd.DataFrame({"path": [f"{folder}/{name}"], "captures": [n]})

    return stored(captures.select("capture_id", "url", "payload", "digest", "refers_to").mapInPandas(write, "path string, captures long"),
                  "archive-list")


def _fields(stream) -> dict[str, str]:
    """Header fields by lower-case name. Concurrent-to may be repeated; its values are joined by spaces."""
    fields = {}
    while (line := stream.readline()) not in (END, b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]} {value}" if name == "warc-concurrent-to" and name in fields else value
    return fields


def parse_archive(stream) -> Iterator[tuple]:
    """Records of an uncompressed WARC stream, as tuples in the order of ``RECORD``."""
    bare = lambda v: v.strip("<> ") if v else None
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = _fields(stream)
        block = stream.read(int(head.get("content-length", 0)))
        payload, size = block, len(block)
        if head.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(END + END)
            size = len(payload)
            if head["warc-type"] == "revisit":
                sizes = [x.partition(b":")[2] for x in http.split(END) if x.lower().startswith(b"content-length:")]
                size, payload = int(sizes[0]) if sizes else None, None
        digest = head.get("warc-payload-digest", "").rpartition(":")[2] or None
        yield (bare(head.get("warc-record-id")), head.get("warc-type"), head.get("warc-target-uri"),
               [bare(v) for v in head.get("warc-concurrent-to", "").split()], bare(head.get("warc-refers-to")), digest, size, payload)


def read_archives(archives: DataFrame, batch_bytes: int = 1 << 24) -> DataFrame:
    """All records of the archives listed in column ``path``, one task for each few files."""
    columns = [c.split()[0] for c in RECORD.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            store, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
            with store.open_input_stream(name, compression=None) as raw, gzip.open(raw) as stream:
                rows, held = [], 0
                for record in parse_archive(stream):
                    rows.append(record)
                    held += len(record[-1] or b"") + 200
                    if held > batch_bytes:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=columns)

    files = max(1, archives.count())
    return archives.select("path").repartition(files, "path").mapInPandas(read, RECORD)


def assemble_transactions(records: DataFrame) -> DataFrame:
    """One row per capture: structs ``response`` and ``request`` and the array ``metadata``.

    A concurrent-to field ties two records, whichever of them carries it.
    Requests and metadata belong to the responses they are tied to, or else to
    those tied to another record that they are tied to. Captures without a request or metadata keep a null or an empty array;
    requests without a response belong to no capture. Responses are never
    merged, so repeated ones stay repeated.
    """
    fields = F.struct(*records.columns)
    response = records.filter(F.col("record_type").isin("response", "revisit")).select(F.col("record_id").alias("capture_id"), fields.alias("response"))
    other = records.filter(F.col("record_type").isin("request", "metadata"))
    ends = lambda a, b: F.struct(a.alias("record_id"), b.alias("via"))
    ties = records.select(F.explode(F.flatten(F.transform("concurrent_to", lambda c: F.array(
        ends(F.col("record_id"), c), ends(c, F.col("record_id")))))).alias("t")).select("t.*").distinct()
    near = ties.withColumnRenamed("via", "capture_id").join(response.select("capture_id"), "capture_id", "left_semi").select("record_id", "capture_id")
    far = ties.join(near.select(F.col("record_id").alias("via"), "capture_id"), "via").select("record_id", "capture_id")
    homes = near.withColumn("is_near", F.lit(True)).unionByName(far.withColumn("is_near", F.lit(False))).groupBy("record_id").agg(
        F.collect_set(F.when(F.col("is_near"), F.col("capture_id"))).alias("near"), F.collect_set("capture_id").alias("all"))
    homes = homes.select("record_id", F.explode(F.when(F.size("near") > 0, F.col("near")).otherwise(F.col("all"))).alias("key"))
    tied = other.select("record_id", "record_type", fields.alias("r")).join(homes, "record_id")
    by_capture = tied.groupBy("key").agg(
        F.min_by("r", F.when(F.col("record_type") == "request", F.col("r.record_id"))).alias("request"),
        F.collect_set(F.when(F.col("record_type") == "metadata", F.col("r"))).alias("metadata"))
    return response.join(by_capture, F.col("capture_id") == F.col("key"), "left").select(
        "capture_id", "response", "request", F.coalesce("metadata", F.array()).alias("metadata"))


def sha1_base32(hex_digest: pd.Series) -> pd.Series:
    return hex_digest.map(lambda h: base64.b32encode(bytes.fromhex(h)).decode())


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive ``page_id``, ``url``, ``html``; pages with equal content revisit the one with the largest id.

    A null page is an empty payload. Repeated rows of that largest id are
    responses too. Only digests and ids are grouped; the join that brings each
    page its response's id can split a payload shared by very many pages.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    kept = rows.groupBy("sha1").agg(F.max("page_id").alias("first_id")).withColumnRenamed("sha1", "same")
    name = lambda page_id: F.concat(F.lit("urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), F.col("sha1"))
    base32 = F.pandas_udf(sha1_base32, "string")
    captures = rows.join(kept, F.col("sha1") == F.col("same")).select(
        name(F.col("page_id")).alias("capture_id"), "url", "payload", base32("sha1").alias("digest"),
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), name(F.col("first_id"))).alias("refers_to"))
    return write_archives(captures, folder)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write every page to WARC archives, read them back and list the assembled captures."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    records = stored(read_archives(archive_pages(pages, new_output_dir(spark, "warc"))).drop("payload"), "warc-records")
    page_of = lambda uri: F.expr(f"try_cast(split_part({uri}, ':', 3) as bigint)")
    return assemble_transactions(records).select(
        page_of("capture_id").alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.record_type").alias("record_type"),
        page_of("response.refers_to").alias("refers_to"), F.col("response.target_uri").alias("url"),
        F.col("request").isNotNull().alias("has_request"), F.size("metadata").alias("n_metadata"))
