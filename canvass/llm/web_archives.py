"""Web archives (WARC): write pages, make archives seekable, and read records back by an index.

Some tools gzip an archive as a whole. Such a file can only be read from its
beginning. ``normalise_archives`` inflates each of them once, writes every
record again as a gzip member of its own, as the format's standard wants, and
keeps an index of where each record lies, so that later readers open only the
records they need.

Tasks write archive files of their own under names that no other attempt uses.
A file counts once the index names it, and Spark commits the index; what a lost
executor leaves behind is never read.

Archives are opened through Arrow's file systems: a mounted folder, HDFS, S3 or
Google Cloud Storage.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import read_table
from canvass.sources.storage import session_folder, stage

LINE = "\r\n"
END = b"\r\n\r\n"
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNK = 1 << 20
ROWS_AT_ONCE = 5_000
BYTES_AT_ONCE = 16 << 20


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base 32, as archives write payload digests."""
    tens = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*tens), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is NULL."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit("")) for name, value in fields])


def page_records(pages: DataFrame, revisit_from: int = 0, written_at: datetime | None = None) -> DataFrame:
    """``record``: each page as an archive record, less the blank lines that follow it.

    Of pages with equal payloads, the one with the smallest page_id is a
    response and the others revisit it without a payload. Payloads shorter than
    ``revisit_from`` bytes are always responses, as are rows without a page_id
    and rows that repeat the smallest one. A NULL html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    known = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload.cast("binary")).alias("digest"))
    long_enough = known.where(F.octet_length("payload") >= revisit_from)
    repeated = long_enough.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    known = known.join(stage(repeated.drop("n"), "repeated_payloads"), "digest", "left")

    first = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size)), F.lit(LINE))
    block = F.when(first.isNull(), F.concat(http, "payload")).otherwise(http)
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    day = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    header = _lines(
        ("WARC-Type", F.when(first.isNull(), "response").otherwise("revisit")),
        ("WARC-Record-ID", F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))),
        ("WARC-Date", F.lit(day)),
        ("WARC-Target-URI", url),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), first.cast("string"), F.lit(">"))),
        ("WARC-Profile", F.when(first.isNotNull(), SAME_PAYLOAD)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    return known.select(F.concat(F.lit(f"WARC/1.1{LINE}"), header, F.lit(LINE), block).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives that are gzipped as a whole, one for each task."""
    records.write.option("compression", "gzip").option("lineSep", END.decode()).text(folder)


def _file(path: str) -> tuple[FileSystem, str]:
    """The file system and the path in it; Hadoop writes local paths with a single slash."""
    return FileSystem.from_uri("file:///" + path[5:].lstrip("/") if path.startswith("file:") else path)


def _inflated(source) -> Iterator[bytes]:
    """The content of a gzip file of one or several members, in chunks."""
    inflater, data = zlib.decompressobj(31), b""
    while data := data or source.read(CHUNK):
        yield inflater.decompress(data, CHUNK)
        data = inflater.unconsumed_tail
        if inflater.eof:
            data = inflater.unused_data
            inflater = zlib.decompressobj(31)
    while not inflater.eof and (rest := inflater.decompress(inflater.unconsumed_tail, CHUNK)):
        yield rest


def fields_of(header: bytes) -> dict[str, str]:
    """Named fields of a header, names in lower case."""
    pairs = (line.partition(":") for line in header.decode("utf-8", "replace").split(LINE)[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(fields, record)`` of an archive's content, each record with its closing blank lines."""
    data, at, header_end, fields = bytearray(), 0, -1, {}
    for chunk in chunks:
        del data[:at]
        at, header_end = 0, header_end - at if header_end >= 0 else -1
        data += chunk
        while True:
            if header_end < 0:
                while data[at : at + 1] in (b"\r", b"\n"):
                    at += 1
                header_end = data.find(END, at)
                if header_end < 0:
                    break
                fields = fields_of(bytes(data[at:header_end]))
            end = header_end + len(END) + int(fields["content-length"])
            if len(data) < end:
                break
            yield fields, bytes(data[at:end]) + END
            at, header_end = end, -1
    if bytes(data[at:]).strip(b"\r\n"):
        raise ValueError("the archive ends within a record")


INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, target_uri string, payload_digest string"


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all gzipped archives in ``source`` with one gzip member for each record; return their index.

    The archives go to ``target/archives`` and the index, a table of each
    record's file, offset and length, to ``target/index``. An archive that
    breaks off within a record is an error; an empty one has no records.
    """

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            for number, path in enumerate(batch["path"]):
                name = f"{target}/archives/{path.rsplit('/', 1)[-1].split('.')[0]}-{attempt}-{number}.warc.gz"
                source_fs, source_path = _file(path)
                target_fs, target_path = _file(name)
                target_fs.create_dir(target_path.rsplit("/", 1)[0])
                rows, offset = [], 0
                with source_fs.open_input_stream(source_path, compression=None) as src, target_fs.open_output_stream(target_path, compression=None) as out:
                    for fields, record in split_records(_inflated(src)):
                        member = gzip.compress(record, 6, mtime=0)
                        out.write(member)
                        keys = ("warc-record-id", "warc-type", "warc-target-uri", "warc-payload-digest")
                        rows.append((name, offset, len(member), *map(fields.get, keys)))
                        offset += len(member)
                        if len(rows) == ROWS_AT_ONCE:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                yield pd.DataFrame(rows, columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path")
    # One task for each archive: a file gzipped as a whole has to be read from its beginning.
    files.repartition(max(1, files.count())).mapInPandas(rewrite, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` lists, each read from its own place in its archive.

    Besides the index's columns: ``refers_to``, the record that a revisit
    repeats; ``payload_bytes``, by the HTTP header; and ``payload``, NULL for a
    revisit.
    """
    columns = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened, file = None, None
        for batch in batches:
            rows, waiting = [], 0
            for row in batch[columns].itertuples(index=False):
                if row.path != opened:
                    fs, path = _file(row.path)
                    opened, file = row.path, fs.open_input_file(path)
                file.seek(row.offset)
                header, _, block = gzip.decompress(file.read(row.length))[: -len(END)].partition(END)
                http, _, payload = block.partition(END)
                size = fields_of(http).get("content-length")
                rows.append((*row, fields_of(header).get("warc-refers-to"), int(size or len(payload)), payload if row.record_type == "response" else None))
                waiting += len(payload)
                if waiting >= BYTES_AT_ONCE:
                    yield pd.DataFrame(rows, columns=[*columns, "refers_to", "payload_bytes", "payload"])
                    rows, waiting = [], 0
            yield pd.DataFrame(rows, columns=[*columns, "refers_to", "payload_bytes", "payload"])

    return index.select(*columns).mapInPandas(read, f"{INDEX_SCHEMA}, refers_to string, payload_bytes long, payload binary")


def archived_pages(pages: DataFrame, folder: str, revisit_from: int = 0) -> DataFrame:
    """Archive pages in ``folder``, and tell from the archives how each page was kept.

    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``, one
    row for each row of ``pages``; digests of responses are worked out anew
    from what was read. ``page_records`` says which pages are revisits.
    """
    write_archives(page_records(pages, revisit_from), f"{folder}/whole")
    records = read_records(normalise_archives(pages.sparkSession, f"{folder}/whole", folder))
    kind = pages.schema["page_id"].dataType

    def page(record_id: str) -> Column:
        return F.nullif(F.regexp_extract(record_id, f"^<{RECORD_ID}(.*)>$", 1), F.lit("")).cast(kind)

    digest = F.coalesce(base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1))
    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"), "record_type", page("refers_to").alias("refers_to")
    )


def page_archive_records(spark, data_dir: str) -> DataFrame:
    """All pages, written to web archives and read back."""
    return archived_pages(read_table(spark, data_dir, "pages"), session_folder(spark, "web_archives"))
