"""Incremental ingestion: find the input lines that a dataset has not loaded yet.

Each dataset keeps two ledgers. ``sources`` records the path, size and modification time of every file read, so
unchanged files are never reopened. ``receipts`` records their contents: the id and hash of each landed line, and
the name and content hash of each text file. This allows a file to land in parts and skips duplicates regardless
of location. Text files have no stable line ids to distinguish old lines from new ones, so a text file that was
modified in place is rejected.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.skew import join_salted
from reelrank.sources.deliveries import LineFormat, delivery_path, text_lines
from reelrank.sources.scratch import materialize
from reelrank.sources.store import Store
from reelrank.sources.tables import SCHEMAS, Folders

MAX_LISTED_FILES = 10_000


class ChangedDeliveryError(ValueError):
    """Raised when the contents of a previously ingested text file have changed."""


@dataclass(frozen=True)
class IncrementalBatch:
    """New lines and their ledger entries, which must be published atomically with the output of those lines."""

    lines: DataFrame
    sources: DataFrame
    receipts: DataFrame


def read_incremental_batch(
    store: Store,
    dataset: str,
    input_dir: Folders,
    kind: LineFormat,
    encoding: str,
    ledger_prefix: str = "",
) -> IncrementalBatch | None:
    """Read the input that the dataset has not ingested yet, or return None if there is nothing new.

    A dataset that ingests several delivery types uses ``ledger_prefix`` to keep separate ledgers for each.
    """
    path = delivery_path(store.spark, input_dir, kind)
    lines = _read_new_files(
        store.spark,
        path,
        kind,
        encoding,
        store.read_appended(dataset, f"{ledger_prefix}sources"),
    )
    if lines is None:
        return None
    filter_new_lines = (
        _filter_new_landed_lines
        if path.endswith(".parquet")
        else _filter_new_text_lines
    )
    known = store.read_appended(dataset, f"{ledger_prefix}receipts")
    new_lines, receipts = filter_new_lines(lines, known)
    if known is not None and new_lines.isEmpty():
        return None
    return IncrementalBatch(
        new_lines.drop("source"), lines.select("source").distinct(), receipts
    )


def _source_metadata() -> Column:
    return F.struct(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("source")


def _read_new_files(
    spark: SparkSession,
    path: str,
    kind: LineFormat,
    encoding: str,
    known: DataFrame | None,
) -> DataFrame | None:
    """Read lines and their ``source`` metadata from files not in ``known``. Return None if no files are new."""

    def read_files(*paths: str) -> DataFrame:
        if path.endswith(".parquet"):
            return (
                spark.read.schema(SCHEMAS[kind.lines_table])
                .parquet(*paths)
                .select("*", _source_metadata())
            )
        return text_lines(
            spark.read.text(list(paths)),
            F.monotonically_increasing_id(),
            encoding,
            _source_metadata(),
        )

    if known is None:
        return read_files(path)
    new_files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", _source_metadata())
        .join(known, "source", "left_anti")
    )
    listed_files = new_files.take(MAX_LISTED_FILES + 1)
    if len(listed_files) > MAX_LISTED_FILES:
        path_col = F.col("source.file_path").alias("path")
        return join_salted(
            read_files(path).select("*", path_col),
            materialize(new_files.select(path_col)),
            "path",
        ).drop("path")
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", file.path) for file in listed_files
    ]
    return read_files(*escaped_paths) if listed_files else None


def _build_ledger_entries(df: DataFrame, **overrides: Column) -> DataFrame:
    """Build ledger rows. ``path`` is null for landed lines, and ``line_id`` is null for text files."""
    defaults = {
        "line_id": F.lit(None).cast("bigint"),
        "path": F.lit(None).cast("string"),
    }
    return df.select(
        "file_name",
        "digest",
        *(value.alias(name) for name, value in (defaults | overrides).items()),
    )


def _filter_new_landed_lines(
    lines: DataFrame, known: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the new landed lines and their ledger entries. Only the batch's id range is read from the ledger."""
    new_lines = lines.withColumn("digest", F.xxhash64("raw_line"))
    if known is not None:
        min_id, max_id = lines.agg(F.min("line_id"), F.max("line_id")).first()
        known_in_range = known.filter(F.col("line_id").between(min_id, max_id))
        new_lines = materialize(
            new_lines.join(
                known_in_range, ["line_id", "file_name", "digest"], "left_anti"
            )
        )
    return new_lines.drop("digest"), _build_ledger_entries(
        new_lines, line_id=F.col("line_id")
    )


def _filter_new_text_lines(
    lines: DataFrame, known: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the lines of text files that don't duplicate an ingested file, and a ledger entry for every file."""
    lines_with_path = lines.withColumn("path", F.col("source.file_path"))
    # Sum the hashes, because duplicate lines would cancel out under XOR.
    digest = (
        (F.sum(F.xxhash64("raw_line").cast("decimal(20, 0)")) % 2**62)
        .cast("bigint")
        .alias("digest")
    )
    file_digests = lines_with_path.groupBy("file_name", "path").agg(digest)
    if known is not None:
        file_digests = materialize(file_digests)
        unmatched_paths = materialize(
            file_digests.join(known, ["file_name", "digest"], "left_anti").select(
                "path"
            )
        )
        if changed := unmatched_paths.join(known, "path", "left_semi").first():
            raise ChangedDeliveryError(
                f"{changed.path} has changed since it was loaded; deliver changes in a new file"
            )
        lines_with_path = join_salted(
            lines_with_path, unmatched_paths, "path", "left_semi"
        )
    return lines_with_path.drop("path"), _build_ledger_entries(
        file_digests, path=F.col("path")
    )
