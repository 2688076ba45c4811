"""Web archives: write pages as WARC records, make gzip archives seekable, read single records back.

A crawler that compresses a whole archive as one gzip stream leaves a file that can only be read from its start.
The normaliser inflates such a stream once and writes every record as a gzip member of its own, next to an
index of offsets; from then on any task can read any record. Archives are read and written in the tasks through
Arrow's file systems, by the URI that Spark uses for them.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiflow.llm.rows import broadcast_if_small
from kpiflow.plans.common import reuse
from kpiflow.session import fresh_folder

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
#: Uncompressed bytes after which a task starts another archive.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 20
#: Compressed bytes of records that one task reads back.
READ_BYTES = 64 << 20
INDEX_SCHEMA = "offset long, length long, record_type string, record_id string"
RECORD_SCHEMA = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a URI or absolute path, and the path within it."""
    return fs.FileSystem.from_uri(re.sub("^(file:)?/+", "file:///", uri))


def _page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page_id(urn: str | None) -> int | None:
    found = re.search(r"urn:page:(-?\d+)", urn or "")
    return int(found[1]) if found else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: a response, or a revisit without its payload if it refers to another page's."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _page_urn(page_id), "WARC-Date": date,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Refers-To": _page_urn(refers_to), "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name; the first line is left out."""
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html, digest, refers_to) as archives of one gzip stream each; their URIs."""
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context, archives, out, written = TaskContext.get(), [], None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None or written > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # An attempt that fails leaves files that no list names.
                    archives.append(posixpath.join(folder, f"{context.partitionId()}-{context.taskAttemptId()}-{len(archives)}.warc.gz"))
                    system, path = open_file_system(archives[-1])
                    sink, written = system.open_output_stream(path, compression=None), 0
                    out = _closing(gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=4, mtime=0), sink)
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (row.page_id, row.refers_to))
                data = record(page_id, row.url, (row.html or "").encode(), row.digest, refers_to, date)
                out.write(data)
                written += len(data)
        if out is not None:
            out.close()
        yield pd.DataFrame({"archive": archives}, dtype=object)

    columns = pages.select("page_id", "url", "html", "digest", "refers_to")
    # Ids as text: pandas would turn large numbers beside nulls into inexact floats.
    columns = columns.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    return reuse(columns.mapInPandas(write, "archive string"))


class _closing:
    """A gzip writer that closes the stream below it too."""

    def __init__(self, writer: gzip.GzipFile, sink):
        self.write, self._both = writer.write, (writer, sink)

    def close(self) -> None:
        for part in self._both:
            part.close()


def inflated(stream) -> Iterator[bytes]:
    """Decompressed chunks of a gzip stream of one or more members."""
    inflate = zlib.decompressobj(wbits=31)
    while data := stream.read(CHUNK):
        while data:
            if chunk := inflate.decompress(data, CHUNK):
                yield chunk
            data = inflate.unconsumed_tail
            if inflate.eof:
                data = inflate.unused_data
                inflate = zlib.decompressobj(wbits=31)


def normalise_archive(source, target) -> list[tuple[int, int, str, str]]:
    """Copy the records of one gzip stream into a member each; offset, length, type and id of every member.

    Neither the stream nor a record is ever held whole.
    """
    index, offset, chunks, rest = [], 0, inflated(source), b""
    while True:
        while b"\r\n\r\n" not in rest:
            if (more := next(chunks, None)) is None:
                if rest.strip():
                    raise ValueError("the archive ends within a record header")
                return index
            rest += more
        head, _, rest = rest.partition(b"\r\n\r\n")
        fields = headers(head.lstrip())
        left, length, deflate = int(fields["content-length"]) + 4, 0, zlib.compressobj(4, wbits=31)
        length += target.write(deflate.compress(head.lstrip() + b"\r\n\r\n"))
        while left:
            if not rest and (rest := next(chunks, None)) is None:
                raise ValueError("the archive ends within a record")
            length += target.write(deflate.compress(rest[:left]))
            left, rest = left - min(left, len(rest)), rest[left:]
        length += target.write(deflate.flush())
        index.append((offset, length, fields.get("warc-type", ""), fields.get("warc-record-id", "")))
        offset += length


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise every listed archive into ``folder``, each with an index beside it; archive and index URIs."""
    def normalise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["archive"]:
                name = posixpath.basename(archive).removesuffix(".warc.gz")
                target = posixpath.join(folder, f"{name}-{TaskContext.get().taskAttemptId()}.warc.gz")
                system, path = open_file_system(archive)
                out_system, out_path = open_file_system(target)
                with system.open_input_stream(path, compression=None) as source, out_system.open_output_stream(out_path, compression=None) as out:
                    index = normalise_archive(source, out)
                with out_system.open_output_stream(out_path + ".idx", compression=None) as out:
                    out.write("".join("\t".join(map(str, row)) + "\n" for row in index).encode())
                yield pd.DataFrame({"archive": [target], "index": [target + ".idx"]})

    spread = archives.repartition(max(1, archives.count()), "archive")
    return reuse(spread.mapInPandas(normalise, "archive string, index string"))


def read_index(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The index rows of all archives listed by ``normalise_archives``, with the archive that each points into."""
    name = F.element_at(F.split(F.col("index"), "/"), -1)
    listed = [r["index"] for r in archives.select("index").collect()]
    if not listed:
        return spark.createDataFrame([], f"{INDEX_SCHEMA}, archive string")
    rows = spark.read.schema(INDEX_SCHEMA).csv(listed, sep="\t").withColumn("name", F.element_at(F.split(F.input_file_name(), "/"), -1))
    return rows.join(archives.select("archive", name.alias("name")), "name").drop("name")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the indexed records, each from its own offset; digests of stored payloads are verified."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, members in batch.groupby("archive"):
                system, path = open_file_system(archive)
                with system.open_input_file(path) as source:
                    found = []
                    for offset, length in zip(members["offset"], members["length"]):
                        source.seek(offset)
                        found.append(_parsed(gzip.decompress(source.read(length)), payloads))
                yield pd.DataFrame(found, columns=[f.split()[0] for f in RECORD_SCHEMA.split(", ")], dtype=object)

    size = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, size // READ_BYTES)
    spread = index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return spread.mapInPandas(read, RECORD_SCHEMA)


def _parsed(data: bytes, payloads: bool) -> tuple:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    revisit = fields["warc-type"] == "revisit"
    if not revisit and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"record {fields['warc-record-id']} does not match its digest")
    return (_page_id(fields["warc-record-id"]), fields.get("warc-target-uri"), None if revisit or not payloads else payload,
            int(headers(http)["content-length"]), digest, fields["warc-type"], _page_id(fields.get("warc-refers-to")))


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add digest and refers_to to ``pages`` (page_id, url, html).

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the page with the largest id keeps its own; the
    others refer to it. Rows that repeat this largest id keep theirs too, as do pages when no id is known.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = pages.withColumns({"digest": F.sha1(payload), "long": F.octet_length(payload) >= LEAST_REVISIT_BYTES})
    shared = reuse(pages.where("long").groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                   .where("n > 1 AND original IS NOT NULL").select("digest", "original"))
    refers = F.when(F.col("long") & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    return pages.join(broadcast_if_small(shared), "digest", "left").withColumn("refers_to", refers).drop("long", "original")


def archive_round_trip(spark: SparkSession, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as whole-stream archives, normalise these and read every record back from its offset.

    A null html is an empty payload. Columns: page_id, payload_bytes, payload_digest (SHA-1 in hex),
    record_type (response or revisit), refers_to.
    """
    work = fresh_folder(spark, "warc")
    for name in ("whole", "members"):
        system, path = open_file_system(f"{work}/{name}")
        system.create_dir(path)
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    archives = normalise_archives(write_archives(with_revisits(pages), f"{work}/whole", date), f"{work}/members")
    return read_records(read_index(spark, archives), payloads=False).drop("url", "payload").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
