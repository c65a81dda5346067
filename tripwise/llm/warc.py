"""Web archives: write pages as WARC files, make them seekable, and read them back.

Spark's text writer makes each archive one gzip stream, which must be inflated from
its start to reach any record. The normaliser inflates such a stream once, writes every
record as a gzip member of its own, and puts an index of the members' offsets beside
the archive. Any record can then be read alone.

The folders must be reachable both for Spark and for ``pyarrow.fs`` (a shared folder,
S3, GCS or HDFS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwise.llm.storage import Workspace, numbered, read

#: Payloads of at least so many bytes are stored once.
MIN_SHARED_BYTES = 0
RECORDS_PER_ARCHIVE = 50_000
WRITTEN_AT = "1970-01-01T00:00:00Z"
_CHUNK = 1 << 20
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base 32: 160 bits are 32 digits of five bits, found 20 bits at a time."""
    digest = F.sha1(content)
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, work: Workspace, name: str = "archives", min_shared_bytes: int = MIN_SHARED_BYTES,
                   written_at: str = WRITTEN_AT) -> str:
    """Write a record per row of ``pages`` (``page_id, url, html``) and return the folder.

    Of the pages with equal payloads of at least ``min_shared_bytes`` bytes, the one with
    the smallest ``page_id`` is a response and the others are revisits that refer to it,
    without its payload. ``pages`` is a stored table: rows that repeat an id are told apart
    by their place in it. A null ``html`` is an empty payload, a null id comes last, and a
    null ``url`` leaves the target out.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = numbered(pages.select("page_id", "url", payload.alias("payload")), "row")
    rows = rows.withColumn("digest", base32_sha1(F.col("payload"))).withColumn("size", F.octet_length("payload"))
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "row")
    shared = work.save(rows.where(F.col("size") >= min_shared_bytes).groupBy("digest").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), f"{name}-shared")

    uri = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row, F.lit(">"))
    revisit = F.coalesce(F.col("first.row") != F.col("row"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size",
                    F.lit("\r\n\r\n"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"), F.col("row"))), F.lit(f"WARC-Date: {written_at}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"\s", "%20")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), uri(F.col("first.page_id"), F.col("first.row")))),
        F.when(revisit, F.lit(f"WARC-Profile: {_REVISIT}")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("size"))))
    record = F.concat(head, F.lit("\r\n\r\n"), http, F.when(revisit, "").otherwise(F.col("payload")))
    (rows.join(shared, "digest", "left").select(record.alias("value")).write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(work.path(name)))
    return work.path(name)


def _inflated(stream: pa.NativeFile) -> Iterator[bytes]:
    """The content of a gzip stream of one or more members, piece by piece."""
    inflate, unfinished = zlib.decompressobj(31), False
    while data := stream.read(_CHUNK):
        while data:
            yield inflate.decompress(data)
            data, unfinished = inflate.unused_data, not inflate.eof
            if inflate.eof:
                inflate = zlib.decompressobj(31)
    if unfinished:
        raise ValueError("the archive ends within a gzip member")


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _records(pieces: Iterator[bytes]) -> Iterator[bytes]:
    """The records of a WARC stream; only the current one is held."""
    held = bytearray()
    needed = 0
    for piece in pieces:
        held += piece
        while len(held) >= needed:
            if not needed:
                if (end := held.find(b"\r\n\r\n")) < 0:
                    break
                needed = end + 8 + int(_headers(bytes(held[:end]))["content-length"])
                continue
            yield bytes(held[:needed])
            del held[:needed]
            needed = 0
    if held.strip():
        raise ValueError("the archive ends within a record")


def _normalise(source: str, target: str) -> int:
    """Rewrite the archive ``source`` as ``target`` with one member per record, and index it.

    Both files appear under their names only when complete, so a repeated task replaces them whole.
    """
    files, path = pafs.FileSystem.from_uri(source)
    out = pafs.FileSystem.from_uri(target)[1]
    part, at, index = f"{out}.{uuid4().hex}", 0, []
    with files.open_input_stream(path, compression=None) as stream, files.open_output_stream(part, compression=None) as sink:
        for record in _records(_inflated(stream)):
            member = gzip.compress(record, compresslevel=1, mtime=0)
            sink.write(member)
            index.append(f"{at} {len(member)}\n")
            at += len(member)
    with files.open_output_stream(f"{part}.index", compression=None) as sink:
        sink.write("".join(index).encode())
    files.move(f"{part}.index", f"{out}.index")
    files.move(part, out)
    return len(index)


def _for_each_archive(archives: DataFrame, run, schema: str) -> DataFrame:
    """``run`` on the path of each archive, with the archives dealt out evenly."""
    tasks = max(1, archives.count())
    return archives.repartitionByRange(tasks, "path").mapInArrow(run, schema)


def normalise_archives(spark: SparkSession, folder: str, work: Workspace, name: str = "normalised") -> DataFrame:
    """Make every archive under ``folder`` seekable; returns ``path`` and ``records`` of the new archives.

    Beside each archive stands ``<archive>.index`` with a line per record: its offset and length.
    """
    target = work.path(name)
    files, path = pafs.FileSystem.from_uri(target)
    files.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("path").to_pylist():
                out = f"{target}/{source.rsplit('/', 1)[-1]}".replace(".txt.gz", ".warc.gz")
                yield pa.RecordBatch.from_arrays([pa.array([out]), pa.array([_normalise(source, out)])], ["path", "records"])

    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("path")
    return work.save(_for_each_archive(found, run, "path string, records long"), f"{name}-list")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of indexed archives (``path``): ``record_id, record_type, url, refers_to, payload_digest,
    payload_bytes`` and ``payload`` (null for revisits). Digest and bytes are those of the full payload: of
    a response's as it was read, of a revisit's as its record states them."""
    names = ["record_id", "record_type", "url", "refers_to", "payload_digest", "payload_bytes", "payload"]

    def parse(record: bytes) -> tuple:
        head, _, rest = record.partition(b"\r\n\r\n")
        warc = _headers(head)
        http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")
        if warc["warc-type"] == "revisit":
            digest, size, payload = warc["warc-payload-digest"].rpartition(":")[2], int(_headers(http)["content-length"]), None
        else:
            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
        return (warc["warc-record-id"], warc["warc-type"], warc.get("warc-target-uri"), warc.get("warc-refers-to"),
                digest, size, payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string())
                            for n in names])
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                files, path = pafs.FileSystem.from_uri(uri)
                with files.open_input_stream(f"{path}.index", compression=None) as stream:
                    index = [tuple(map(int, line.split())) for line in stream.read().splitlines()]
                with files.open_input_file(path) as archive:
                    held, size = [], 0
                    for at, length in index:
                        held.append(parse(gzip.decompress(archive.read_at(length, at))))
                        size += held[-1][5] + 500
                        if size > _CHUNK:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in held], schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist([dict(zip(names, x)) for x in held], schema)

    return _for_each_archive(archives, run, "record_id string, record_type string, url string, refers_to string, "
                                            "payload_digest string, payload_bytes long, payload binary")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its record in the archives states it, after writing, normalising and reading them."""
    work = Workspace(spark, "warc")
    folder = write_archives(read(spark, root, "pages"), work)
    records = read_archives(normalise_archives(spark, folder, work))
    page = lambda uri: F.expr(f"try_cast(split_part({uri}, ':', 3) as bigint)")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"))
