"""Schemas and readers for input tables, each a ``<name>.parquet`` file or directory under an input directory."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from reelrank.settings import StreamSettings
from reelrank.sources import filesystem

# One input directory, or several that are searched in order.
Folders = str | os.PathLike | Sequence[str]

_LINES_SCHEMA = (
    "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string"
)

SCHEMAS = {
    "users": "user_id bigint, gender string, age int, occupation int, zip_code string",
    "movies": "movie_id bigint, title string, genres string",
    "ratings": "user_id bigint, movie_id bigint, rating int, epoch_seconds bigint",
    "user_lines": _LINES_SCHEMA,
    "movie_lines": _LINES_SCHEMA,
    "rating_lines": _LINES_SCHEMA,
    "known_user_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    "new_user_requests": (
        "request_id bigint, age int, gender string, occupation int, requested_at timestamp_ntz"
    ),
    "new_movie_requests": "request_id bigint, title string, genres string, requested_at timestamp_ntz",
    "rerank_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    "rerank_candidates": "request_id bigint, movie_id bigint, score double",
    "user_factors": "user_id bigint, factors array<double>",
    "movie_factors": "movie_id bigint, factors array<double>",
}


def normalize_folders(input_dir: Folders) -> list[str]:
    folders = [input_dir] if isinstance(input_dir, str | os.PathLike) else input_dir
    return [os.fspath(folder).rstrip("/") for folder in folders]


def find_input_path(spark: SparkSession, input_dir: Folders, *patterns: str) -> str:
    """Return the path of the first matching pattern, searching the input directories in order."""
    for folder in normalize_folders(input_dir):
        for pattern in patterns:
            path = f"{folder}/{pattern}"
            if filesystem.exists(spark, path):
                return path
    raise FileNotFoundError(f"no {' or '.join(patterns)} in {input_dir}")


def table_path(spark: SparkSession, input_dir: Folders, name: str) -> str:
    return find_input_path(spark, input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: Folders, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(spark, input_dir, name))


def read_tables(
    spark: SparkSession, input_dir: Folders, *names: str
) -> list[DataFrame]:
    return [read_table(spark, input_dir, name) for name in names]


def rate_limited_reader(
    spark: SparkSession, settings: StreamSettings
) -> DataStreamReader:
    """Return a stream reader that limits each micro-batch by file count or bytes."""
    # By default, Spark silently skips files more than a week older than the newest file.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if settings.max_files:
        return reader.option("maxFilesPerTrigger", settings.max_files)
    return reader.option("maxBytesPerTrigger", settings.max_bytes)


def stream_table(
    spark: SparkSession, input_dir: Folders, name: str, settings: StreamSettings
) -> DataFrame:
    """Read an input table as a file stream."""
    path = table_path(spark, input_dir, name)
    if filesystem.is_file(spark, path):
        # The file stream source rejects a single-file path, but accepts a glob matching only that file.
        folder, file_name = path.rsplit("/", 1)
        path = f"{folder}/{{{file_name}}}"
    return rate_limited_reader(spark, settings).schema(SCHEMAS[name]).parquet(path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash file metadata under ``paths`` to detect added, removed or rewritten files without opening them."""
    if not paths:
        return ""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return str(tuple(files.agg(F.count("*"), digest).first()))
