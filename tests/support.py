"""Test helpers for writing input tables, querying DuckDB, and comparing results."""

import math
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

import reelrank
from reelrank.sources import filesystem
from reelrank.sources.store import COMMIT_MARKER, Store
from reelrank.sources.tables import SCHEMAS

SQL_FILES = {
    path.stem: path for path in sorted(Path(reelrank.__file__).parent.rglob("*.sql"))
}

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class Case:
    """Input tables paired with a shared output directory, so that each model is fitted only once across tests."""

    def __init__(self, spark, input_dir, output_dir):
        self.spark = spark
        self.folder = input_dir
        self.store = Store(spark, output_dir)

    def run(self, job, **options):
        return job(self.spark, self.folder, output_dir=self.store.root, **options)

    def rows(self, table):
        return to_tuples(read_input(self.folder, table))

    def vectors(self, dataset, table, key, column):
        """Load a stored vector table as a dict mapping each key to a NumPy array."""
        return {
            row[key]: np.array(row[column])
            for row in self.store.read(dataset, table).collect()
        }

    def factors(self, dataset):
        """Load the user and movie factors of a stored rating model."""
        return [
            self.vectors(dataset, f"{side}_factors", f"{side}_id", "factors")
            for side in ("user", "movie")
        ]


def write_inputs(input_dir, **tables):
    """Append one Parquet file to each input table, from tuples or an Arrow table, and return the input directory."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            columns = (column.split() for column in SCHEMAS[name].split(", "))
            schema = pa.schema(
                [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
            )
            rows = pa.Table.from_pylist(
                [dict(zip(schema.names, row, strict=True)) for row in rows], schema
            )
        table_dir = Path(input_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(input_dir)


def read_input(input_dir, name):
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def query_duckdb(input_dir, sql):
    """Run a SQL query against the tables in the input directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (Path(input_dir) / f"{name}.parquet").exists():
                connection.register(name, read_input(input_dir, name))
        return connection.sql(sql).to_arrow_table()


def to_tuples(table):
    """Convert an Arrow table or a DataFrame to a list of row tuples."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that two lists of tuples match, ignoring row order and floating-point summation error."""

    def sort_key(row):
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _is_close(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return got == wanted


def assert_matches_sql(result_df, input_dir, job_name):
    expected = query_duckdb(input_dir, SQL_FILES[job_name].read_text())
    assert result_df.columns == expected.column_names
    assert_same_rows(to_tuples(result_df), to_tuples(expected))


def ranked_lists(ranked_df, key):
    """Group rows by key in rank order, asserting that each group's ranks are consecutive from 1."""
    rows_by_key = {}
    for row in sorted(ranked_df.collect(), key=lambda row: row.rank):
        rows_by_key.setdefault(row[key], []).append(row)
        assert row.rank == len(rows_by_key[row[key]])
    return rows_by_key


@contextmanager
def session_settings(spark, settings):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def crash_before_commit(dataset):
    """Simulate a crash after the dataset's next version is written but before it is committed."""
    return _crash_at_commit(dataset, marks_complete=False)


def crash_after_commit(dataset):
    """Simulate a crash immediately after the dataset's next version is committed."""
    return _crash_at_commit(dataset, marks_complete=True)


def _crash_at_commit(dataset, marks_complete):
    original_create_text = filesystem.create_text

    def create_text_with_crash(spark, path, text):
        is_target = f"/{dataset}/" in path and path.endswith(COMMIT_MARKER)
        if marks_complete or not is_target:
            original_create_text(spark, path, text)
        if is_target:
            raise Stopped

    return patch.object(filesystem, "create_text", create_text_with_crash)
