"""Write pages as WARC 1.1 archives, deduplicated with revisit records, and read possibly corrupt archives."""

import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, sha2, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare.functions.expressions import aliased_columns, quoted
from rainfare.llm.core.groups import salted_join
from rainfare.llm.formats.warc_salvage import (
    BLANK_LINE,
    CorruptRange,
    Record,
    base32_digest,
    recover_records,
)

# Spark loads files up to this size whole, from any filesystem it supports. Larger files are streamed.
WHOLE_FILE_BYTES = 64 * 1024**2

_BATCH_BYTES = 4 * 1024**2
_ENTRY_OVERHEAD_BYTES = 1024
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_ENTRY_SCHEMA = (
    "path string, offset long, length long, record_type string, headers map<string, string>, payload binary, "
    "payload_digest string, problem string"
)


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def build_gzip_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
) -> bytes:
    """Serialize a page as one gzip member: a response record, or a payload-free revisit of ``original_page_id``."""
    digest = base32_digest(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode()
    block += BLANK_LINE + (payload if original_page_id is None else b"")
    headers = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=_URL_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base32_digest(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original_page_id is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original_page_id, digest),
        }
    header_text = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in headers.items()
                if value is not None
            ),
        ]
    )
    return zlib.compress(
        header_text.encode() + BLANK_LINE + block + BLANK_LINE, level=3, wbits=31
    )


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to ``*.warc.gz`` files in ``output_dir``, which must not already exist.

    Among pages with identical HTML, the one with the smallest id is written as a response and the rest as revisits.
    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Rows with a null id are always responses,
    and duplicate rows produce duplicate records. Pages are never truncated, other columns are ignored, and empty input
    produces no archives.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                build_gzip_record(*(value.as_py() for value in row), date)
                for row in zip(*batch.columns)
            ]
            yield pa.record_batch([pa.array(members, pa.binary())], ["member"])

    payloads_df = pages_df.selectExpr(
        f"bigint({quoted(id_column)}) AS id",
        f"string({quoted(url_column)}) AS url",
        f"coalesce(binary({quoted(html_column)}), X'') AS payload",
    ).withColumn("digest", unhex(sha2("payload", 256)))
    originals_df = (
        payloads_df.groupBy("digest")
        .agg(*aliased_columns(original="min(id)", n="count(id)"))
        .where("n > 1")
    )
    records_df = salted_join(payloads_df, originals_df, "digest", "id", "left")
    records_df = records_df.selectExpr(
        "id", "url", "payload", "if(id > original, original, NULL) AS original"
    )
    _write_gzip_members(
        records_df.mapInArrow(to_gzip_members, "member binary"),
        _possible_trailing_bytes(payloads_df),
        output_dir,
    )


def _possible_trailing_bytes(payloads_df: DataFrame) -> range:
    """Return the possible last bytes of a gzip member: the high byte of its uncompressed size, 0 below 16 MB."""
    max_bytes = (
        payloads_df.selectExpr(
            "max(octet_length(payload) + 3L * coalesce(octet_length(url), 0))"
        ).first()[0]
        or 0
    )
    return range(((max_bytes + _ENTRY_OVERHEAD_BYTES) >> 24) + 1)


def _write_gzip_members(
    members_df: DataFrame, trailing_bytes: range, output_dir: str
) -> None:
    """Write gzip members with Spark's text writer, so any filesystem works and task retries leave no duplicates.

    The writer passes bytes through unchanged but appends a line separator to every row, so each member's last byte is
    stripped and used as the separator.
    """
    spark = members_df.sparkSession
    for trailing_byte in trailing_bytes:
        lines_df = members_df.where(f"substring(member, -1) = X'{trailing_byte:02x}'")
        lines_df = lines_df.selectExpr(
            "string(substring(member, 1, length(member) - 1))"
        )
        lines_df.write.mode("append" if trailing_byte else "error").text(
            output_dir, compression="none", lineSep=chr(trailing_byte)
        )
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(output_dir).getFileSystem(spark._jsc.hadoopConfiguration())
    for part_file in fs.globStatus(hadoop_path(f"{output_dir}/part-*.txt")):
        name = part_file.getPath().getName().removesuffix(".txt")
        if part_file.getLen() and not fs.rename(
            part_file.getPath(), hadoop_path(f"{output_dir}/{name}.warc.gz")
        ):
            raise OSError(f"Could not name the archive {name} in {output_dir}")


def _to_entry_row(path: str, entry: Record | CorruptRange) -> dict:
    row = {"path": path, "offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        return row | {"problem": entry.problem}
    is_http = entry.headers.get("content-type", "").startswith("application/http")
    payload = entry.block.partition(BLANK_LINE)[2] if is_http else entry.block
    row |= {"record_type": entry.headers["warc-type"], "headers": entry.headers}
    return row | {"payload": payload, "payload_digest": base32_digest(payload)}


def read_archives(
    spark: SparkSession, input_dir: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the ``*.warc`` and ``*.warc.gz`` files in ``input_dir``, with one row per valid record or corrupt range.

    Every row has a ``path``, ``offset`` and ``length``. Records also have ``record_type``, ``headers`` keyed by
    lowercase name, ``payload`` and ``payload_digest`` (base32 SHA-1). Corrupt ranges have a ``problem`` instead. Empty
    files produce no rows. Files larger than ``whole_file_bytes`` must be on a filesystem that PyArrow supports.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, buffered_bytes = [], 0
        for path, content in (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        ):
            if content.is_valid:
                file = pa.BufferReader(content.as_buffer())
            else:
                fs, fs_path = FileSystem.from_uri(quote(path, safe=":/@"))
                file = fs.open_input_file(fs_path)
            with file:
                for entry in recover_records(file, file.size()):
                    entries.append(_to_entry_row(path, entry))
                    buffered_bytes += (
                        len(entries[-1].get("payload", b"")) + _ENTRY_OVERHEAD_BYTES
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(entries, arrow_schema)
                        entries, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(entries, arrow_schema)

    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    small_files_df = files_df.where(f"length <= {whole_file_bytes}").select(
        "path", "content"
    )
    large_files_df = files_df.where(f"length > {whole_file_bytes}").selectExpr(
        "path", "binary(NULL)"
    )
    return small_files_df.union(large_files_df).mapInArrow(parse_files, schema)


def get_quarantined_ranges(entries_df: DataFrame) -> DataFrame:
    """Return the corrupt byte ranges that ``read_archives`` skipped."""
    return entries_df.where("problem IS NOT NULL").select(
        "path", "offset", "length", "problem"
    )


def build_record_index(entries_df: DataFrame) -> DataFrame:
    """Index the output of ``read_archives``, replacing headers and payloads with join keys and the payload size."""
    return entries_df.selectExpr(
        "* EXCEPT (headers, payload)",
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-record-id'] AS record_id",
        "headers['warc-refers-to'] AS original_id",
        "bigint(length(payload)) AS payload_bytes",
    )


def resolve_revisits(index_df: DataFrame) -> DataFrame:
    """Return the size and digest of the full payload for each response and revisit in a record index.

    ``refers_to`` is the id of the page that a revisit duplicates. If that response is missing, all three are null.
    """
    responses_df = index_df.where("record_type = 'response'")
    originals_df = responses_df.groupBy(*aliased_columns(original_id="record_id")).agg(
        *aliased_columns(
            payload_bytes="min(payload_bytes)",
            payload_digest="min(payload_digest)",
            refers_to="min(page_id)",
        )
    )
    revisits_df = index_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    resolved_df = salted_join(
        revisits_df, originals_df, "original_id", "record_id", "left"
    ).select(columns)
    return (
        responses_df.withColumn("refers_to", lit(None).cast("long"))
        .select(columns)
        .union(resolved_df)
    )
