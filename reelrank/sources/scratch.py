"""Materialize intermediate tables on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Disable artifact isolation: an isolated session starts its own Python workers and recompiles all code.
WRITE_SETTINGS = {
    SHUFFLE_CLEANUP_SETTING: "true",
    "spark.sql.artifact.isolation.enabled": "false",
}

_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scoped_folder", default=None
)
_application_folders: dict[str, TemporaryFolder] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, and set it on the SparkContext for MLlib if needed.

    Only a local session may leave it unset, in which case a temporary directory is used until the application exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        temp_folder = TemporaryFolder(spark, tempfile.gettempdir())
        temp_folder.remove_at_exit()
        checkpoint_dir = temp_folder.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def unique_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. Results needed later must be written elsewhere."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    """Return the scratch directory for tables that must stay readable until the application exits."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
        folder.remove_at_exit()
        _application_folders[app_id] = folder
    return _application_folders[app_id]


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once by writing it to a scratch table and reading it back.

    This truncates the lineage and gives the planner accurate size statistics, so the table is broadcast only if
    it is small.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(
        _write(df, _current_folder(spark), compression)
    )


def _current_folder(spark: SparkSession) -> TemporaryFolder:
    return _scoped_folder.get() or _application_folder(spark)


def _write(
    df: DataFrame,
    folder: TemporaryFolder,
    compression: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> str:
    path = f"{folder.path}/{uuid.uuid4().hex}"
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, partitionBy=partition_by, compression=compression)
    return path


class Checkpoints:
    """Manage scratch tables for a multi-step job, freeing disk space as the job progresses.

    Spark keeps shuffle files until the driver runs garbage collection. These tables are written by a dedicated
    session that deletes shuffle files after each write, leaving the caller's session config unchanged.
    """

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> None:
        self._spark = spark
        self._writing = spark.newSession()
        self._folders: dict[DataFrame, TemporaryFolder] = {}
        for key, value in spark.conf.getAll.items() - self._writing.conf.getAll.items():
            if spark.conf.isModifiable(key):
                self._writing.conf.set(key, value)
        for key, value in {**WRITE_SETTINGS, **(settings or {})}.items():
            self._writing.conf.set(key, value)

    @contextmanager
    def handed_over(self, df: DataFrame) -> Iterator[DataFrame]:
        """Yield ``df`` bound to the writer session, so a write to any destination cleans up its shuffle files."""
        view_name = f"rows_{uuid.uuid4().hex}"
        df.createGlobalTempView(view_name)
        try:
            yield self._writing.table(
                f"{self._spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            self._spark.catalog.dropGlobalTempView(view_name)

    def store(
        self, df: DataFrame, partition_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Materialize a DataFrame and clean up its shuffle files."""
        folder = TemporaryFolder(self._spark, _current_folder(self._spark).path)
        with self.handed_over(df) as writer_df:
            path = _write(writer_df, folder, partition_by=partition_by)
        checkpoint_df = self._spark.read.schema(df.schema).parquet(path)
        self._folders[checkpoint_df] = folder
        return checkpoint_df

    def discard(self, checkpoint_df: DataFrame) -> None:
        """Delete a table returned by ``store``. It must not be read afterwards."""
        self._folders.pop(checkpoint_df).remove()


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and clean up its shuffle files. Use when the result is much smaller than the shuffle."""
    return Checkpoints(df.sparkSession).store(df)


def create_local_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples, using Arrow to avoid the Python workers that a plain list requires."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
