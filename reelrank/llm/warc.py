"""Read and write WARC files (ISO 28500) as DataFrames.

Each record is a row with a ``head`` (the version line and header fields, verbatim) and a content ``block``.
All I/O uses Spark's built-in readers and writers, so any file system is supported and an executor failure
leaves no partial output.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm.batches import SLICE_SIZE, get_data_bytes, chunked_udf
from reelrank.sources import filesystem

RECORD_SCHEMA = "head string, block binary"
VERSION_LINE = "WARC/1.1\r\n"
MAX_HEADER_BYTES = 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_UNKNOWN_SIZE = 2**62
_VERSION = re.compile(rb"WARC/\d\.\d+\r?\n")
_BLANK_LINE = re.compile(rb"\n(\r?\n)")
_CONTENT_LENGTH = re.compile(
    rb"\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r?\n", re.IGNORECASE
)


def field(name: str) -> Column:
    """Extract the first value of a header field from ``head`` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract("head", f"\\n(?i:\\Q{name}\\E):[ \\t]*([^\\r\\n]*)", 1)
    return F.nullif(value, F.lit(""))


def build_response_records(
    captures: DataFrame,
    capture_id: Column | str,
    extra_fields: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Build a response record from each row's ``url``, ``date`` (ISO 8601 string), ``http_head`` and ``body``.

    Record ids are derived from ``capture_id`` and the capture's content, so they are stable across task retries.
    Null content is treated as empty and null header fields are omitted. Newlines in a field are percent-encoded.
    """
    body = F.coalesce(F.col("body").cast("binary"), F.lit(b""))
    block = F.concat(F.concat_ws("", "http_head", F.lit("\r\n")).cast("binary"), body)
    fields = {
        "WARC-Target-URI": F.col("url"),
        "WARC-Date": F.col("date"),
        **(extra_fields or {}),
    }
    header_lines = F.concat_ws(
        "",
        *(
            _header_line(name, _escape_newlines(value))
            for name, value in fields.items()
        ),
    )
    records = captures.select(
        capture_id, header_lines, block, F.sha2(block, 256), F.sha2(body, 256)
    )
    records = records.toDF(
        "capture_id", "lines", "block", "block_digest", "payload_digest"
    )

    record_hash = F.sha2(
        F.concat_ws("\n", F.col("capture_id").cast("string"), "lines", "block_digest"),
        256,
    )
    uuid = F.regexp_replace(
        record_hash,
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-8$4-$5>",
    )
    head = F.concat(
        F.lit(f"{VERSION_LINE}WARC-Type: response\r\n"),
        _header_line("WARC-Record-ID", uuid),
        "lines",
        _header_line("WARC-Block-Digest", F.concat(F.lit("sha256:"), "block_digest")),
        _header_line(
            "WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")
        ),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header_line("Content-Length", F.length("block").cast("string")),
    )
    return records.select(head.alias("head"), "block")


def _header_line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))


def _escape_newlines(value: Column) -> Column:
    return F.replace(
        F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )


def write_warc(records: DataFrame, output_dir: str, compression_level: int = 1) -> None:
    """Write each partition to a ``.warc.gz`` file in a new directory, with one gzip member per record.

    Row order is preserved. Rows with a null ``head`` are dropped, and a null ``block`` is written as empty.
    """

    def compress(contents: pa.Array) -> pa.Array:
        members = (
            zlib.compress(content, compression_level, _GZIP_WBITS)
            for content in contents.to_pylist()
        )
        # Spark appends a separator to each row. A member under 16 MiB ends in a zero byte, so strip it and let the
        # separator restore it. Larger members are padded with an empty member, which always ends in a zero byte.
        padded = (
            member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member
            for member in members
        )
        return pa.array([member[:-1] for member in padded], pa.binary())

    block = F.coalesce("block", F.lit(b""))
    content = F.concat(
        F.col("head").cast("binary"), F.lit(b"\r\n"), block, F.lit(b"\r\n\r\n")
    )
    members = records.filter(F.col("head").isNotNull()).select(
        chunked_udf(lambda: compress, "binary")(content)
    )
    members.select(members[0].cast("string").alias("value")).write.text(
        output_dir, compression="none", lineSep="\0"
    )
    for name in filesystem.list_names(records.sparkSession, output_dir):
        if name.startswith("part-") and name.endswith(".txt"):
            filesystem.rename(
                records.sparkSession,
                f"{output_dir}/{name}",
                f"{output_dir}/{name[:-4]}.warc.gz",
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a file, or all ``.gz``, ``.warc``, ``.wat`` and ``.wet`` files in a directory or glob.

    Returns ``file``, ``offset`` (in the uncompressed file), ``head`` and ``block``. Record boundaries depend on the
    lengths of earlier records, so each file is streamed through a single task in bounded memory, whatever its size.
    Uncompressed files need a shuffle to restore the order of their splits. Bytes outside any record are skipped,
    and a truncated record at the end of an uncompressed file is returned with its partial block.
    """

    def read_lines(
        pattern: str, file_size: Column, *extra_columns: Column
    ) -> DataFrame:
        data = F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("data")
        text_df = spark.read.text(path, lineSep="\n", pathGlobFilter=pattern)
        return text_df.select(
            F.col("_metadata.file_path").alias("file"),
            file_size.alias("size"),
            data,
            *extra_columns,
        )

    sort_key = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id()
    ).alias("place")
    splits = read_lines("*.{warc,wat,wet}", F.col("_metadata.file_size"), sort_key)
    uncompressed_lines = (
        splits.repartition("file").sortWithinPartitions("file", "place").drop("place")
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, chunks in groupby(
            _iter_file_chunks(batches), key=lambda chunk: chunk[0]
        ):
            for records in _parse_records(data for _, data in chunks):
                if records:
                    columns = [
                        [file] * len(records),
                        *map(list, zip(*records, strict=True)),
                    ]
                    yield pa.record_batch(
                        columns, names=["file", "offset", "head", "block"]
                    )

    all_lines = read_lines("*.gz", F.lit(_UNKNOWN_SIZE)).union(uncompressed_lines)
    return all_lines.mapInArrow(
        parse_partition, f"file string, offset bigint, {RECORD_SCHEMA}"
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the contents of a partition's files in order, as (file, chunk) pairs of bounded size."""
    current_file, remaining_bytes = None, 0
    for batch in batches:
        runs, start = pc.run_end_encode(batch["file"]), 0
        for file, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if file != current_file:
                current_file = file
                remaining_bytes = batch["size"][start].as_py()
            # Truncate to the file size: a newline was appended to every line, but the last may not have had one.
            data = get_data_bytes(batch["data"][start:end])[:remaining_bytes]
            start = end
            remaining_bytes = remaining_bytes - len(data)
            yield from (
                (file, data[pos : pos + SLICE_SIZE])
                for pos in range(0, len(data), SLICE_SIZE)
            )


def _parse_records(
    chunks: Iterator[np.ndarray],
) -> Iterator[list[tuple[int, str, bytes]]]:
    """Parse a file incrementally, yielding the (offset, head, block) records completed by each chunk."""
    buffer = bytearray()
    buffer_offset = 0
    partial_record = None
    for chunk in chunks:
        buffer += memoryview(chunk)
        records, pos, partial_record = [], 0, None
        while version := _VERSION.search(buffer, pos):
            pos = version.start()
            blank_line = _BLANK_LINE.search(buffer, pos, pos + MAX_HEADER_BYTES)
            if not blank_line and len(buffer) < pos + MAX_HEADER_BYTES:
                break
            length = blank_line and _CONTENT_LENGTH.search(
                buffer, pos, blank_line.end()
            )
            if not length:
                pos = version.end()
                continue
            head = buffer[pos : blank_line.start(1)].decode(errors="replace")
            end = blank_line.end() + int(length[1])
            if end > len(buffer):
                partial_record = buffer_offset + pos, head, blank_line.end() - pos
                break
            records.append(
                (buffer_offset + pos, head, bytes(buffer[blank_line.end() : end]))
            )
            pos = end
        else:
            # Keep the last few bytes in case the next version line spans the chunk boundary.
            pos = max(pos, len(buffer) - 2 * len(VERSION_LINE))
        del buffer[:pos]
        buffer_offset += pos
        yield records
    if partial_record:
        offset, head, block_start = partial_record
        yield [(offset, head, bytes(buffer[block_start:]))]
