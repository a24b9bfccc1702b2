"""Non-negative alternating least squares (ALS) whose results are independent of how the ratings are partitioned.

Each side's ids are partitioned into blocks that hold their ratings. In each step, a block receives the factors
its ratings reference, solves for its own ids and sends their factors to the other side's blocks that need them.
A skewed id with very many ratings is split across blocks. Its least-squares problem depends only on sums over
its ratings, so those blocks emit partial sums, which each consumer aggregates and solves.

A checkpoint stores one copy of the factors per block group and replaces the previous checkpoint. One copy per
block would be many times larger, so only small fits shuffle per-block copies. In large fits, each block reads its
group's copy from the checkpoint and filters it, so neither factors nor ratings are shuffled.
"""

import io
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from typing import ClassVar, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.matrices import (
    minimise_non_negative,
    ridge_non_negative,
    to_list_array,
)
from reelrank.operators.skew import join_lookup, shard_count, shard_id_for_value
from reelrank.settings import FactorSettings
from reelrank.sources.scratch import Checkpoints, materialize

IDS_PER_SOLVE = 256
PAIRS_PER_SOLVE = 4096
IDS_PER_MESSAGE = 4096
PAIRS_PER_SORT = 2**18
STEPS_PER_CHECKPOINT = 8
BYTES_PER_CHECKPOINT = 2**27

# Up to this size, shuffling the factor copies is faster than planning a read for every block.
MAX_SHUFFLED_BYTES = 2**29

# Larger groups use less disk, but each block scans more factors that it doesn't need.
BLOCKS_PER_GROUP = 24

STEP_SPARK_CONF = {
    # Factors compress poorly, and a step has too few rows to benefit from whole-stage codegen.
    "spark.sql.parquet.compression.codec": "none",
    "parquet.enable.dictionary": "false",
    "spark.sql.codegen.wholeStage": "false",
    # Small batches let a task process one while it reads the next.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # A step needs exactly one task per block. Spark would otherwise merge a union of single partitions into one task.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.unionOutputPartitioning": "false",
}

# Message types: factors for the other side, partial sums of a split id, final factors, a block's own ratings, or a
# warm-start mask of its positive factors. The mask passes through the other side's step as WAITING_GUESS.
FACTORS, SUMS, RESULT, RATINGS, WAITING_GUESS, GUESS = range(6)
_MESSAGE_SCHEMA = "kind int, block int, ids binary, numbers binary"


@dataclass(frozen=True)
class RatingBlocks:
    """User or movie rating blocks. Each row of ``blocks`` holds the data that one block reuses across steps.

    ``n_others`` is the total number of other-side ids that the blocks reference.
    """

    blocks: DataFrame
    n_blocks: int
    has_split_ids: bool
    n_others: int

    @cached_property
    def ratings(self) -> DataFrame:
        """The blocks as ``RATINGS`` messages."""
        return self.blocks.selectExpr(
            f"{RATINGS} AS kind", "block", "X'' AS ids", "content AS numbers"
        )

    @cached_property
    def ratings_by_block(self) -> list[DataFrame]:
        return [
            self.ratings.filter(f"block = {block}") for block in range(self.n_blocks)
        ]


class Solver(Protocol):
    """Interface for fitting ``rank`` parameters of type ``dtype`` per id from sums over that id's ratings."""

    dtype: type
    rank: int

    def starting_values(self, ids: np.ndarray) -> np.ndarray:
        """Return the initial user parameters."""

    def solve_block(
        self, content: dict, other_factors: np.ndarray, was_positive: np.ndarray
    ) -> tuple[np.ndarray, Iterable]:
        """Return a block's parameters (valid only for unsplit ids) and the partial sums of each split id."""

    def solve_sums(self, sums: np.ndarray) -> np.ndarray:
        """Solve for the parameters of split ids from their sums aggregated over all blocks."""


@dataclass(frozen=True)
class FactorSolver:
    """Solver for non-negative factors that minimise the regularised squared error."""

    settings: FactorSettings
    dtype: ClassVar[type] = np.float32

    @property
    def rank(self) -> int:
        return self.settings.rank

    def starting_values(self, ids: np.ndarray) -> np.ndarray:
        return _initialise_factors(ids, self.settings)

    def solve_block(
        self, content: dict, other_factors: np.ndarray, was_positive: np.ndarray
    ) -> tuple[np.ndarray, Iterable]:
        offsets = content["offsets"]
        is_unsplit = ~content["is_split"]
        n_pairs = np.diff(offsets)
        n_ratings = np.add.reduceat(content["counts"], offsets[:-1], dtype=np.int64)
        factors = np.zeros(was_positive.shape, self.dtype)

        def build_problems(
            indices: np.ndarray, width: int
        ) -> tuple[np.ndarray, np.ndarray]:
            """Build each id's weighted design matrix and targets, zero-padded to ``width`` rows."""
            positions = np.arange(width)
            sizes = n_pairs[indices, None]
            pair_indices = offsets[indices, None] + np.minimum(positions, sizes - 1)
            weights = np.sqrt(content["counts"][pair_indices], dtype=float)
            is_valid = positions < sizes
            design = other_factors.take(
                content["columns"][pair_indices], axis=0
            ).astype(float)
            needs_scaling = ~is_valid | (weights != 1)
            design[needs_scaling] *= (weights * is_valid)[needs_scaling, None]
            return design, content["stars"][pair_indices] / weights * is_valid

        def compute_partial_sums(index: int) -> np.ndarray:
            (design,), (targets,) = build_problems(np.array([index]), n_pairs[index])
            return np.concatenate(
                [(design.T @ design).ravel(), targets @ design, [n_ratings[index]]]
            )

        # Batch ids with similar pair counts. An id's padded width depends only on its own count.
        granularity = 2 ** np.maximum(np.log2(n_pairs).astype(int) - 3, 0)
        widths = np.where(is_unsplit, -(-n_pairs // granularity) * granularity, 0)
        for width in np.unique(widths[is_unsplit]).tolist():
            bucket = np.flatnonzero(widths == width)
            for chunk in _slices(
                len(bucket), min(IDS_PER_SOLVE, max(1, PAIRS_PER_SOLVE // width))
            ):
                indices = bucket[chunk]
                penalties = self.settings.regularisation * n_ratings[indices]
                factors[indices] = ridge_non_negative(
                    *build_problems(indices, width), penalties, was_positive[indices]
                )
        return factors, map(compute_partial_sums, np.flatnonzero(~is_unsplit))

    def solve_sums(self, sums: np.ndarray) -> np.ndarray:
        rank = self.rank
        quadratic = sums[:, : rank * rank].reshape(-1, rank, rank)
        linear = sums[:, rank * rank : -1]
        penalties = (
            self.settings.regularisation * sums[:, -1, None, None] * np.eye(rank)
        )
        return minimise_non_negative(quadratic + penalties, linear).astype(self.dtype)


def assign_blocks(
    pairs: DataFrame, key: str, counts: DataFrame, n_blocks: int, pairs_per_shard: int
) -> DataFrame:
    """Add each pair's block for one side as ``<key>_block``, and flag ids that span blocks in ``<key>_is_split``."""
    n_shards = F.least(
        shard_count(F.col("n_pairs"), pairs_per_shard), F.lit(n_blocks)
    ).alias("n_shards")
    skewed_keys = counts.filter(F.col("n_pairs") > pairs_per_shard).select(
        key, n_shards
    )
    base_block = shard_id_for_value(key, F.lit(n_blocks))
    salt = F.zeroifnull(shard_id_for_value(F.struct("user_id", "movie_id")))
    block_columns = {
        f"{key}_block": (base_block + salt) % n_blocks,
        f"{key}_is_split": F.zeroifnull("n_shards") > 1,
    }
    return (
        join_lookup(pairs, materialize(skewed_keys), key, "left")
        .withColumns(block_columns)
        .drop("n_shards")
    )


def checkpoint_blocks(
    checkpoints: Checkpoints, pairs: DataFrame, key: str, other_key: str, n_blocks: int
) -> DataFrame:
    """Build and checkpoint one side's blocks from distinct pairs with a rating count ``n``, ``stars`` and block ids."""
    selected = pairs.select(
        f"{key}_block",
        key,
        f"{key}_is_split",
        other_key,
        f"{other_key}_block",
        "n",
        "stars",
    )
    renamed = selected.toDF("block", "id", "is_split", "other", "reader", "n", "stars")
    serialised = renamed.mapInArrow(
        _serialise_partition, "block int, pairs binary"
    ).repartitionById(n_blocks, "block")
    blocks = serialised.mapInArrow(_pack_block, "block int, content binary")
    return checkpoints.store(blocks, partition_by=["block"])


def run_als(
    users: RatingBlocks, movies: RatingBlocks, solver: Solver, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Run ALS and return the (id, factors) DataFrames for users and movies."""
    checkpoints = Checkpoints(users.blocks.sparkSession, STEP_SPARK_CONF)
    checkpoint_dfs = []
    n_steps = 2 * iterations
    inputs = movies.ratings.repartitionById(movies.n_blocks, "block")
    shuffle_bytes = []
    for step in range(n_steps):
        side, other = (users, movies) if step % 2 else (movies, users)
        is_final = step >= n_steps - 2
        has_next_step = step < n_steps - 1
        shuffle_bytes.append(
            other.n_blocks
            * other.n_others
            * (8 + np.dtype(solver.dtype).itemsize * solver.rank)
        )
        is_checkpoint_due = (
            len(shuffle_bytes) == STEPS_PER_CHECKPOINT
            or sum(shuffle_bytes) > BYTES_PER_CHECKPOINT
        )
        is_large = shuffle_bytes[-1] > MAX_SHUFFLED_BYTES
        should_checkpoint = (
            side.has_split_ids or is_final or is_checkpoint_due or is_large
        )
        routing = _OutputRouting(
            other.n_blocks,
            BLOCKS_PER_GROUP if should_checkpoint else 1,
            has_next_step,
            is_final,
        )
        messages = inputs.mapInArrow(
            partial(_run_block_step, solver=solver, outlet=routing, is_first=step == 0),
            _MESSAGE_SCHEMA,
        )
        if not should_checkpoint:
            inputs = _shuffle_to_blocks(other, messages)
            continue
        grouped = messages.selectExpr(
            "*", f"int(block DIV {BLOCKS_PER_GROUP}) AS block_group"
        )
        checkpoint_df = checkpoints.store(
            grouped, ["block_group"] if other.n_blocks > BLOCKS_PER_GROUP else None
        )
        if checkpoint_dfs and has_next_step:
            checkpoints.discard(checkpoint_dfs.pop())
        checkpoint_dfs.append(checkpoint_df)
        inputs = (
            _read_block_inputs(other, checkpoint_df)
            if is_large
            else _shuffle_to_blocks(
                other, _replicate_group_messages(other, checkpoint_df)
            )
        )
        shuffle_bytes = []
    return _read_factors(checkpoint_dfs[1], users, solver), _read_factors(
        checkpoint_dfs[0], movies, solver
    )


def _shuffle_to_blocks(side: RatingBlocks, messages: DataFrame) -> DataFrame:
    """Shuffle each block's ratings and incoming messages into one partition per block."""
    return side.ratings.union(messages).repartitionById(side.n_blocks, "block")


def _replicate_group_messages(
    side: RatingBlocks, checkpoint_df: DataFrame
) -> DataFrame:
    """Read a checkpoint's messages, replicating group-level messages to every block in the group."""
    last_block = f"if(kind IN {FACTORS, SUMS}, least(block + {BLOCKS_PER_GROUP}, {side.n_blocks}) - 1, block)"
    messages = checkpoint_df.filter(f"kind != {RESULT}")
    return messages.selectExpr(
        "kind", f"explode(sequence(block, {last_block})) AS block", "ids", "numbers"
    )


def _read_block_inputs(side: RatingBlocks, checkpoint_df: DataFrame) -> DataFrame:
    """Read each block's ratings, own messages and group messages into one partition per block, without a shuffle."""

    def read_block(block: int) -> DataFrame:
        group_filter = f"block_group = {block // BLOCKS_PER_GROUP} AND kind != {RESULT}"
        messages = checkpoint_df.filter(
            f"{group_filter} AND (kind IN {FACTORS, SUMS} OR block = {block})"
        )
        return (
            side.ratings_by_block[block].union(messages.drop("block_group")).coalesce(1)
        )

    return reduce(DataFrame.union, map(read_block, range(side.n_blocks)))


def _read_factors(
    checkpoint_df: DataFrame, side: RatingBlocks, solver: Solver
) -> DataFrame:
    """Read (id, factors) from a side's final checkpoint. Every group has all partial sums, so only group 0 is read."""
    schema = f"id bigint, factors array<{'float' if solver.dtype is np.float32 else 'double'}>"

    def solve_split_id(partials: pa.Table) -> pa.Table:
        factors = _solve_split_ids([partials["numbers"].to_pylist()], solver)
        return pa.table(
            {
                "id": np.frombuffer(partials["ids"][0].as_py(), np.int64),
                "factors": to_list_array(factors),
            }
        )

    first_group = checkpoint_df.filter("block_group = 0")
    results, sums = (
        first_group.filter(f"kind = {kind}").select("ids", "numbers")
        for kind in (RESULT, SUMS)
    )
    unpacked = results.mapInArrow(partial(_unpack_factors, dtype=solver.dtype), schema)
    return (
        unpacked.union(sums.groupBy("ids").applyInArrow(solve_split_id, schema))
        if side.has_split_ids
        else unpacked
    )


def _serialise_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise a partition's pairs as compressed Arrow data per block. Plain rows would use several times the disk."""
    serialised, buffered = [], []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= PAIRS_PER_SORT:
            serialised += _serialise_pairs_by_block(pa.Table.from_batches(buffered))
            buffered = []
    yield from serialised
    if buffered:
        yield from _serialise_pairs_by_block(pa.Table.from_batches(buffered))


def _serialise_pairs_by_block(pairs: pa.Table) -> Iterator[pa.RecordBatch]:
    id_order = np.argsort(pairs["id"].to_numpy())
    pairs = pairs.take(
        id_order[
            np.argsort(
                _downcast_lossless(pairs["block"].to_numpy())[id_order], kind="stable"
            )
        ]
    )
    for start, size in zip(
        *np.unique(pairs["block"].to_numpy(), return_index=True, return_counts=True)[1:]
    ):
        block_pairs = pairs.slice(start, size)
        sink = io.BytesIO()
        with pa.ipc.new_stream(
            sink, block_pairs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            writer.write_table(block_pairs)
        yield from pa.table(
            {"block": block_pairs["block"][:1], "pairs": [sink.getvalue()]}
        ).to_batches()


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a block's ratings in CSR layout, along with the other-side blocks that read each id's factors."""
    tables = [
        pa.ipc.open_stream(payload.as_py()).read_all()
        for batch in batches
        for payload in batch["pairs"]
    ]
    if not tables:
        return
    pairs = pa.concat_tables(tables)
    ids, first_indices, rows = np.unique(
        pairs["id"].to_numpy(), return_index=True, return_inverse=True
    )
    other_ids, columns = np.unique(pairs["other"].to_numpy(), return_inverse=True)
    order = np.argsort(rows * len(other_ids) + columns)
    n_readers = int(pairs["reader"].to_numpy().max()) + 1
    routes = np.sort(rows * n_readers + pairs["reader"].to_numpy())
    source_rows, readers = np.divmod(routes[np.diff(routes, prepend=-1) > 0], n_readers)
    content = io.BytesIO()
    np.savez(
        content,
        ids=ids.astype(np.int64),
        is_split=pairs["is_split"].to_numpy()[first_indices],
        offsets=np.append(0, np.bincount(rows).cumsum()),
        other_ids=other_ids.astype(np.int64),
        columns=columns[order].astype(np.int32),
        counts=_downcast_lossless(pairs["n"].to_numpy())[order],
        stars=_downcast_lossless(pairs["stars"].to_numpy())[order],
        readers=_downcast_lossless(readers),
        n_readers=_downcast_lossless(np.bincount(source_rows)),
    )
    yield from pa.table(
        {"block": pairs["block"][:1], "content": [content.getvalue()]}
    ).to_batches()


def _downcast_lossless(values: np.ndarray) -> np.ndarray:
    """Downcast to the smallest lossless integer type, if any. This saves I/O, as blocks are read in every step."""
    with np.errstate(invalid="ignore"):
        candidates = (values.astype(dtype) for dtype in (np.int8, np.int16, np.int32))
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )


def _initialise_factors(ids: np.ndarray, settings: FactorSettings) -> np.ndarray:
    """Generate random unit vectors that depend only on the id and the seed, using the SplitMix64 constants."""
    hashes = ids.astype(np.uint64)[:, None] + np.random.default_rng(
        settings.seed % 2**64
    ).integers(2**64, size=settings.rank, dtype=np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes = (hashes ^ hashes >> shift) * np.uint64(multiplier)
    vectors = ((hashes >> 40) + 1).astype(np.float32)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class _OutputRouting:
    """Routing for a step's factors: to the other side if ``is_read``, and to the result if ``is_final``.

    The other side's ``n_blocks`` form groups of ``blocks_per_copy``. Each group shares one copy of a message,
    addressed to its first block.
    """

    n_blocks: int
    blocks_per_copy: int
    is_read: bool
    is_final: bool


class _BlockState:
    """A block's state during one step. Accepts messages in any order and keeps only the factors it references."""

    def __init__(self, solver: Solver) -> None:
        self.solver = solver
        self.number = self.content = self.others = self.rows = None
        self.n_kept = 0
        self.guess = b""
        self.unread = []
        self.sums = defaultdict(list)

    def receive(
        self, kind: int, number: int, ids: pa.Buffer, payload: pa.Buffer
    ) -> None:
        if kind == RATINGS:
            if self.content:
                raise RuntimeError(
                    f"blocks {self.number} and {number} were dealt to the same task"
                )
            self.number, self.content = number, dict(np.load(io.BytesIO(payload)))
            n_others = len(self.content["other_ids"])
            self.others = np.empty((n_others, self.solver.rank), self.solver.dtype)
            # Row indices start out of bounds, so an id whose factors never arrive raises an error.
            self.rows = np.full(n_others, n_others, np.int32)
        elif kind == GUESS:
            self.guess = bytes(payload)
        else:
            self.unread.append((kind, np.frombuffer(ids, np.int64), payload))
        while self.content and self.unread:
            self._keep(*self.unread.pop())

    def _keep(
        self, kind: int, ids: np.ndarray, payload: pa.Buffer | np.ndarray
    ) -> None:
        positions = self.content["other_ids"].searchsorted(ids)
        matched = np.flatnonzero(
            self.content["other_ids"].take(positions, mode="clip") == ids
        )
        if kind == FACTORS:
            start, self.n_kept = self.n_kept, self.n_kept + len(matched)
            factors = np.frombuffer(payload, self.solver.dtype).reshape(len(ids), -1)
            factors.take(
                matched, axis=0, out=self.others[start : self.n_kept], mode="clip"
            )
            self.rows[positions[matched]] = np.arange(start, self.n_kept)
        elif len(matched):
            self.sums[ids[0]].append(bytes(payload))

    def solve(self, is_first: bool) -> tuple[np.ndarray, Iterable]:
        """Run ``Solver.solve_block`` on this block. Call only after all messages have been received."""
        solver = self.solver
        other_ids = self.content["other_ids"]
        if is_first:
            for chunk in _slices(len(other_ids), IDS_PER_MESSAGE):
                self._keep(
                    FACTORS, other_ids[chunk], solver.starting_values(other_ids[chunk])
                )
        if self.sums:
            self._keep(
                FACTORS,
                np.array(list(self.sums)),
                _solve_split_ids(self.sums.values(), solver),
            )
        size = len(self.content["ids"]) * solver.rank
        bits = np.frombuffer(self.guess, np.uint8)
        was_positive = (
            np.unpackbits(bits, count=size) > 0 if self.guess else np.ones(size, bool)
        )
        content = self.content | {"columns": self.rows[self.content["columns"]]}
        return solver.solve_block(
            content, self.others, was_positive.reshape(-1, solver.rank)
        )


def _run_block_step(
    batches: Iterator[pa.RecordBatch],
    solver: Solver,
    outlet: _OutputRouting,
    is_first: bool,
) -> Iterator[pa.RecordBatch]:
    """Run one ALS step for a task's block, forwarding the other side's warm-start masks and emitting its own."""
    block, warm_starts = _BlockState(solver), []
    for kind, block_id, ids, payload in _batches_to_messages(batches):
        if kind == WAITING_GUESS:
            warm_starts.append((GUESS, block_id, b"", bytes(payload)))
        else:
            block.receive(kind, block_id, ids, payload)
    if block.content:
        factors, partial_sums = block.solve(is_first)
        warm_starts.append((WAITING_GUESS, block.number, b"", np.packbits(factors > 0)))
        yield from _messages_to_batches(
            _emit_messages(block.content, factors, partial_sums, outlet)
        )
    yield from _messages_to_batches(warm_starts)


def _slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _emit_messages(
    content: dict, factors: np.ndarray, partial_sums: Iterable, outlet: _OutputRouting
) -> Iterator[tuple]:
    """Emit the factors of unsplit ids to the blocks that read them, and the partial sums of split ids to all blocks."""
    ids = content["ids"]
    is_split = content["is_split"]
    n_readers = content["n_readers"]
    groups = content["readers"].astype(np.int32) // outlet.blocks_per_copy
    ends = n_readers.cumsum(dtype=np.int64)
    starts = ends - n_readers
    destinations = range(0, outlet.n_blocks, outlet.blocks_per_copy)
    for chunk in _slices(len(ids), IDS_PER_MESSAGE):
        is_unsplit = ~is_split[chunk]
        if outlet.is_final:
            yield RESULT, 0, ids[chunk][is_unsplit], factors[chunk][is_unsplit]
        if outlet.is_read:
            rows = np.arange(len(is_unsplit)).repeat(n_readers[chunk])
            group_masks = np.zeros((len(destinations), len(is_unsplit)), bool)
            group_masks[groups[starts[chunk][0] : ends[chunk][-1]], rows] = is_unsplit[
                rows
            ]
            for group in np.flatnonzero(group_masks.any(axis=1)):
                yield FACTORS, destinations[group], ids[chunk][
                    group_masks[group]
                ], factors[chunk][group_masks[group]]
    for index, sums in zip(np.flatnonzero(is_split), partial_sums, strict=True):
        for destination in destinations:
            yield SUMS, destination, ids[[index]], sums


def _solve_split_ids(
    partials_by_id: Iterable[list[bytes]], solver: Solver
) -> np.ndarray:
    """Aggregate each split id's partial sums and solve it. A fixed summation order gives all tasks the same result."""
    sums = [
        sum(np.frombuffer(payload, np.float64) for payload in sorted(partials))
        for partials in partials_by_id
    ]
    return solver.solve_sums(np.array(sums))


def _messages_to_batches(messages: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    """Yield one record batch per message, so a task never holds its entire output in memory."""
    names = ["kind", "block", "ids", "numbers"]
    types = [pa.int32()] * 2 + [pa.binary()] * 2
    for kind, block, *buffers in messages:
        values = [kind, block, *map(bytes, buffers)]
        yield pa.record_batch(
            [pa.array([value], arrow_type) for value, arrow_type in zip(values, types)],
            names=names,
        )


def _batches_to_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for *header, ids, payload in zip(*batch.columns):
            yield *(
                value.as_py() for value in header
            ), ids.as_buffer(), payload.as_buffer()


def _unpack_factors(
    batches: Iterator[pa.RecordBatch], dtype: type
) -> Iterator[pa.RecordBatch]:
    for packed_ids, payload in _batches_to_messages(batches):
        if len(ids := np.frombuffer(packed_ids, np.int64)):
            factors = np.frombuffer(payload, dtype).reshape(len(ids), -1)
            yield pa.record_batch(
                [ids, to_list_array(factors)], names=["id", "factors"]
            )
