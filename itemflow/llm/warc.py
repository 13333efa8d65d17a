"""Write WARC files with one gzip member per record, and scan gzipped or uncompressed WARC files.

Tasks stream files through ``pyarrow.fs``, so an archive can be on any filesystem it supports that is
accessible to all executors. Files are never fully loaded into memory.
"""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from itemflow.filesystem import FileSystem
from itemflow.schemas import BINARY, LONG, STRING, record
from itemflow.session import register_module_by_value, get_shuffle_partitions

register_module_by_value(__name__)

TARGET_FILE_BYTES = 10**9
READ_BUFFER_BYTES = 2**14
MAX_HEADER_BYTES = 2**16
ROWS_PER_BATCH = 10_000

SEGMENT_SCHEMA = record(
    file=STRING,
    offset=LONG,
    length=LONG,
    digest=BINARY,
    record_id=STRING,
    target_uri=STRING,
)

_GZIP_START = b"\x1f\x8b\x08"
_PLAIN_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"


def build_page_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Encode each page as a gzipped WARC resource record, returning ``page_id`` and ``record``.

    A null ``html`` or ``url`` is treated as empty, and long pages are not truncated. Duplicate rows
    and null ids each get a record, other columns are ignored, and empty input returns no rows. The
    output bytes are deterministic.
    """

    def compress(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch), strict=True)
            yield pa.array(
                [_encode_page_record(*row, captured_at) for row in rows], pa.binary()
            )

    gzip_member = F.arrow_udf(compress, "binary").asNondeterministic()(
        "page_id", "url", F.col("html").cast("binary")
    )
    return pages.select("page_id", gzip_member.alias("record"))


def write_archive(
    records: DataFrame, archive_dir: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Write each ``record`` to a new directory without a shuffle, rolling files at about ``file_bytes``.

    Files are named by partition id and moved into place only when complete, so task retries are safe.
    """
    hadoop_fs = FileSystem(records.sparkSession, archive_dir)
    if hadoop_fs.exists(archive_dir):
        raise FileExistsError(archive_dir)
    hadoop_fs.make_folder(archive_dir)
    uri = _to_pyarrow_uri(hadoop_fs.qualified(archive_dir))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        members = (member.as_py() for batch in batches for member in batch["record"])
        for file_index, first_member in enumerate(members):
            temp_path = f"{root}/_{uuid.uuid4().hex}.part"
            with arrow_fs.open_output_stream(
                temp_path, compression=None, buffer_size=2**20
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= file_bytes:
                        break
            name = f"records-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
            arrow_fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch({"file": [name]})

    records.select("record").mapInArrow(write_partition, "file STRING").write.save(
        format="noop", mode="append"
    )


def scan_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``file``, ``offset``, ``length`` and SHA-256 ``digest`` of each record in ``archive_dir``.

    Corrupt byte ranges are returned as segments with a null ``record_id``, so the rows cover every
    byte of a file even if it is damaged. Empty files produce no rows.
    """
    qualified_path = FileSystem(spark, archive_dir).qualified(archive_dir)
    uri = _to_pyarrow_uri(qualified_path)
    schema = to_arrow_schema(SEGMENT_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, root = fs.FileSystem.from_uri(uri)
        for name in (name for batch in batches for name in batch["name"].to_pylist()):
            with arrow_fs.open_input_file(f"{root}/{name}") as file:
                segments = _scan_segments(
                    io.BufferedReader(file, 2**20), file.size(), name.endswith(".gz")
                )
                while rows := [
                    {"file": name, **segment}
                    for segment in islice(segments, ROWS_PER_BATCH)
                ]:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.load(
        archive_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    relative_paths = files.select(
        F.substr("path", F.lit(len(f"{qualified_path}/") + 1)).alias("name")
    )
    return relative_paths.repartition(get_shuffle_partitions(spark)).mapInArrow(
        scan_partition, SEGMENT_SCHEMA
    )


def _encode_page_record(
    page_id: int | None, url: str | None, html: bytes | None, captured_at: str
) -> bytes:
    body = html or b""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}>",
        "WARC-Date": captured_at,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or ""
        ),
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(body).hexdigest()}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(body),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + body + _BLANK_LINE,
        compresslevel=3,
        mtime=0,
    )


def _scan_segments(
    file: io.BufferedReader, file_size: int, is_compressed: bool
) -> Iterator[dict]:
    """Yield a segment for each valid record and each corrupt byte range in a file."""
    read_record, marker = (
        (_read_gzip_record, _GZIP_START)
        if is_compressed
        else (_read_plain_record, _PLAIN_START)
    )
    prev_end = start = 0
    while start < file_size:
        end, header = read_record(file, start)
        if end is None:
            start = _find_marker(file, marker, start + 1, file_size)
            continue
        if prev_end < start:
            yield _describe_segment(file, prev_end, start, b"")
        yield _describe_segment(file, start, end, header)
        prev_end = start = end
    if prev_end < file_size:
        yield _describe_segment(file, prev_end, file_size, b"")


def _read_gzip_record(file: io.BufferedReader, start: int) -> tuple[int | None, bytes]:
    """Return the end offset and header of the record at ``start``; the offset is None if it is invalid."""
    file.seek(start)
    decompressor = zlib.decompressobj(wbits=31)
    prefix = b""
    try:
        while not decompressor.eof and (chunk := file.read(READ_BUFFER_BYTES)):
            prefix += decompressor.decompress(chunk)[: MAX_HEADER_BYTES - len(prefix)]
    except zlib.error:
        return None, b""
    if not decompressor.eof or not prefix.startswith(_PLAIN_START):
        return None, b""
    return file.tell() - len(decompressor.unused_data), prefix.partition(_BLANK_LINE)[0]


def _read_plain_record(file: io.BufferedReader, start: int) -> tuple[int | None, bytes]:
    """Read an uncompressed record, with the same return values as ``_read_gzip_record``."""
    file.seek(start)
    header = file.read(MAX_HEADER_BYTES).partition(_BLANK_LINE)[0]
    length_match = re.search(
        rb"\r\nContent-Length: *(\d{1,12})(\r\n|\Z)", header, re.IGNORECASE
    )
    if not length_match or not header.startswith(_PLAIN_START):
        return None, b""
    block_end = start + len(header) + len(_BLANK_LINE) + int(length_match[1])
    file.seek(min(block_end, file.raw.size()))
    return (
        (file.tell(), header)
        if file.read(len(_BLANK_LINE)) == _BLANK_LINE
        else (None, b"")
    )


def _find_marker(
    file: io.BufferedReader, marker: bytes, start: int, file_size: int
) -> int:
    """Return the offset of the next ``marker``, or ``file_size`` if there is none."""
    for offset in range(start, file_size, READ_BUFFER_BYTES):
        file.seek(offset)
        if (index := file.read(READ_BUFFER_BYTES + len(marker) - 1).find(marker)) >= 0:
            return offset + index
    return file_size


def _describe_segment(
    file: io.BufferedReader, start: int, end: int, header: bytes
) -> dict:
    file.seek(start)
    digest = hashlib.sha256()
    for offset in range(start, end, READ_BUFFER_BYTES):
        digest.update(file.read(min(READ_BUFFER_BYTES, end - offset)))
    lines = (
        line.partition(":") for line in header.decode(errors="replace").split("\r\n")
    )
    fields = {name.lower(): value.strip(" <>") for name, _, value in lines}
    return {
        "offset": start,
        "length": end - start,
        "digest": digest.digest(),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
    }


def _to_pyarrow_uri(qualified_path: str) -> str:
    """Convert a qualified Hadoop path to a ``pyarrow.fs`` URI."""
    return quote(re.sub("^s3[an]:", "s3:", qualified_path), safe=":/@")
