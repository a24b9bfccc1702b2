"""Read and parse deliveries: ``::``-delimited text with no header or quoting.

A delivery arrives in the input directory either as text files, such as ``ratings.dat`` or
``ratings-2024-01-31.dat``, or as a landing table of raw lines, such as
``rating_lines.parquet``. Both are read as (line_id, file_name, received_at, raw_line).
"""

import codecs
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.demographics import AGE_BANDS, GENDERS, OCCUPATIONS
from reelrank.settings import Settings
from reelrank.sources.tables import (
    Folders,
    normalize_folders,
    find_input_path,
    rate_limited_reader,
    read_table,
    stream_table,
)

SEPARATOR = "::"


@dataclass(frozen=True)
class Field:
    """A field in a delimited line. Fields without a pattern accept any text and must come last."""

    name: str
    type: str
    pattern: str | None = None


@dataclass(frozen=True)
class LineFormat:
    """The declared schema of a delivery type."""

    table: str
    lines_table: str
    ids: tuple[Field, ...]
    values: tuple[Field, ...]

    @property
    def text_files(self) -> str:
        return f"{self.table}*.dat"

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.ids + self.values

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.ids)


def _id(name: str) -> Field:
    return Field(name, "bigint", "[0-9]{1,18}")


def _optional_code_pattern(codes: Iterable[object]) -> str:
    return f"(?:{'|'.join(map(str, codes))})?"


RATINGS = LineFormat(
    table="ratings",
    lines_table="rating_lines",
    ids=(_id("user_id"), _id("movie_id")),
    values=(
        Field("rating", "int", "[1-5]"),
        Field("epoch_seconds", "bigint", "[0-9]{1,10}"),
    ),
)
MOVIES = LineFormat(
    table="movies",
    lines_table="movie_lines",
    ids=(_id("movie_id"),),
    values=(Field("title", "string"), Field("genres", "string")),
)
USERS = LineFormat(
    table="users",
    lines_table="user_lines",
    ids=(_id("user_id"),),
    values=(
        Field("gender", "string", _optional_code_pattern(GENDERS)),
        Field("age", "int", _optional_code_pattern(AGE_BANDS)),
        Field("occupation", "int", _optional_code_pattern(OCCUPATIONS)),
        Field("zip_code", "string"),
    ),
)
LINE_FORMATS = (RATINGS, MOVIES, USERS)


def delivery_path(
    spark: SparkSession, input_dir: Folders, line_format: LineFormat
) -> str:
    """Return the delivery's path, preferring the landing table over text files."""
    return find_input_path(
        spark, input_dir, f"{line_format.lines_table}.parquet", line_format.text_files
    )


def delivery_exists(
    spark: SparkSession, input_dir: Folders, line_format: LineFormat
) -> bool:
    """Return whether the input contains a delivery of this type."""
    try:
        delivery_path(spark, input_dir, line_format)
    except FileNotFoundError:
        return False
    return True


def read_lines(
    spark: SparkSession, input_dir: Folders, line_format: LineFormat, encoding: str
) -> DataFrame:
    """Read all lines of a delivery. Text lines get ids that increase monotonically within each file."""
    path = delivery_path(spark, input_dir, line_format)
    if path.endswith(".parquet"):
        return read_table(spark, input_dir, line_format.lines_table)
    return text_lines(spark.read.text(path), F.monotonically_increasing_id(), encoding)


def stream_lines(
    spark: SparkSession, input_dir: Folders, line_format: LineFormat, settings: Settings
) -> DataFrame:
    """Read a delivery as a stream of lines. ``line_id`` is null for text files.

    If no input exists yet, the stream watches the first input directory for text files.
    """
    try:
        path = delivery_path(spark, input_dir, line_format)
    except FileNotFoundError:
        path = f"{normalize_folders(input_dir)[0]}/{line_format.text_files}"
    if path.endswith(".parquet"):
        return stream_table(spark, input_dir, line_format.lines_table, settings.streams)
    text_df = rate_limited_reader(spark, settings.streams).text(path)
    return text_lines(text_df, F.lit(None).cast("bigint"), settings.encoding)


def _file_name() -> Column:
    """Return the file name. Part files include their directory, since their names can collide across deliveries."""
    name = F.col("_metadata.file_name")
    qualified_name = F.substring_index("_metadata.file_path", "/", -2)
    return (
        F.when(name.endswith(".dat"), name).otherwise(qualified_name).alias("file_name")
    )


def text_lines(
    text_df: DataFrame, line_id: Column, encoding: str, *extra_cols: Column
) -> DataFrame:
    """Convert a text source to the raw line schema, followed by any ``extra_cols``."""
    modified_at = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text_df.select(
        line_id.alias("line_id"),
        _file_name(),
        F.convert_timezone(None, F.lit("UTC"), modified_at).alias("received_at"),
        _decode(F.col("value"), encoding).alias("raw_line"),
        *extra_cols,
    )


def _decode(raw: Column, encoding: str) -> Column:
    """Decode as UTF-8 or a single-byte extension of ASCII, since Spark's text source passes raw bytes through."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(raw)
    decoder = codecs.getincrementaldecoder(encoding)
    charset = "".join(decoder("replace").decode(bytes([byte])) for byte in range(256))
    latin_1 = bytes(range(256)).decode("ISO-8859-1")
    if len(charset) != 256 or charset[:128] != latin_1[:128]:
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    text = F.decode(raw.cast("binary"), "ISO-8859-1")
    return (
        text if charset == latin_1 else F.translate(text, latin_1[128:], charset[128:])
    )


def _starts_with(fields: Sequence[Field]) -> Column:
    """Check that the line starts with these fields. No pattern matches a colon, so no split is needed."""
    patterns = SEPARATOR.join(field.pattern for field in fields if field.pattern)
    return F.col("raw_line").rlike(rf"\A{patterns}(?:{SEPARATOR}|\z)")


def _has_field_count(line_format: LineFormat) -> Column:
    separator_bytes = F.octet_length("raw_line") - F.octet_length(
        F.replace("raw_line", F.lit(SEPARATOR))
    )
    return separator_bytes == len(SEPARATOR) * (len(line_format.fields) - 1)


def _is_valid(line_format: LineFormat) -> Column:
    return _starts_with(line_format.fields) & _has_field_count(line_format)


def parse_valid_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Parse valid lines into typed rows, keeping line id, file name and arrival time. Empty fields become null."""
    split_lines = lines.filter(_is_valid(line_format)).withColumn(
        "pieces", F.split("raw_line", SEPARATOR, -1)
    )
    typed_cols = {
        field.name: F.nullif(F.get("pieces", position), F.lit("")).try_cast(field.type)
        for position, field in enumerate(line_format.fields)
    }
    return split_lines.withColumns(typed_cols).drop("raw_line", "pieces")


def invalid_lines(lines: DataFrame, line_format: LineFormat) -> DataFrame:
    """Return invalid lines unchanged, with their source and the first validation check they fail."""
    reason = (
        F.when(~_has_field_count(line_format), "field_count")
        .when(~_starts_with(line_format.ids), "bad_id")
        .otherwise("bad_value")
    )
    return lines.filter(~_is_valid(line_format)).select(
        F.lit(line_format.lines_table).alias("source_table"),
        "line_id",
        "file_name",
        "raw_line",
        reason.alias("reason"),
    )


def all_invalid_lines(
    spark: SparkSession, input_dir: Folders, encoding: str
) -> DataFrame:
    """Return the union of ``invalid_lines`` across all three delivery types."""
    invalid_dfs = (
        invalid_lines(read_lines(spark, input_dir, fmt, encoding), fmt)
        for fmt in LINE_FORMATS
    )
    return reduce(DataFrame.unionByName, invalid_dfs)
