"""Job input and output locations, with stage caching to skip completed work."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelrank.settings import Settings
from reelrank.sources.scratch import scratch_scope, unique_scratch_path
from reelrank.sources.store import Store, Version
from reelrank.sources.tables import Folders, fingerprint, read_table, table_path


class Workspace:
    """A job's input directories and versioned output store."""

    def __init__(
        self, spark: SparkSession, input_dir: Folders, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.store = Store(
            spark, str(output_dir or unique_scratch_path(spark, "output")).rstrip("/")
        )
        self._can_resume = output_dir is not None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.input_dir, name)

    def paths(self, *tables: str) -> list[str]:
        return [table_path(self.spark, self.input_dir, name) for name in tables]

    def stage(
        self,
        dataset: str,
        build: Callable[[Version], object],
        reads: Sequence[str],
        depends_on: Sequence = (),
    ) -> Version:
        """Return the dataset's current version if it is up to date, otherwise publish a new one using ``build``.

        A version is up to date if the files under the ``reads`` paths, and the settings and upstream versions
        in ``depends_on``, are unchanged since it was built. This lets an interrupted job resume at the stage
        it had reached, and lets new requests be served without refitting a model.
        """
        input_fingerprint = fingerprint(self.spark, reads) if self._can_resume else None
        cache_key = hashlib.sha256(
            repr((input_fingerprint, list(depends_on))).encode()
        ).hexdigest()
        current_version = self.store.current(dataset)
        if current_version and current_version.notes.get("made_from") == cache_key:
            return current_version
        return self._publish(dataset, build, made_from=cache_key)

    def model(
        self,
        dataset: str,
        build: Callable[[Version], object],
        tables: Sequence[str],
        depends_on: Sequence,
        settings: Settings,
    ) -> Version:
        """Run a training ``stage``. With ``serve_only``, return the latest saved version or raise if none exists."""
        if not settings.serve_only:
            return self.stage(dataset, build, self.paths(*tables), depends_on)
        if current_version := self.store.current(dataset):
            return current_version
        raise FileNotFoundError(
            f"{self.store.root} holds no {dataset}, and serve_only forbids fitting it"
        )

    def once(self, dataset: str, build: Callable[[Version], object]) -> Version:
        """Return the dataset's current version, even if it is stale. Run ``build`` only if no version exists."""
        return self.store.current(dataset) or self._publish(dataset, build)

    def stored_table(
        self,
        dataset: str,
        compute: Callable[[], DataFrame],
        reads: Sequence[str],
        depends_on: Sequence = (),
    ) -> DataFrame:
        """Run a ``stage`` that writes a single table named after its dataset, and return that table."""
        stored_version = self.stage(
            dataset,
            lambda version: version.write_and_free(dataset, compute()),
            reads,
            depends_on,
        )
        return stored_version.read(dataset)

    def _publish(
        self, dataset: str, build: Callable[[Version], object], **metadata: str
    ) -> Version:
        with scratch_scope(self.spark), self.store.publish(
            dataset, **metadata
        ) as version:
            build(version)
        return version
