"""Exact top-k item-item similarity based on the co-occurrence of likes.

This is a sparse matrix product with a top-k per row. Pairs of likes are never exploded into rows: each user's
likes are shuffled as a list to the tiles that own those movies, and each tile counts in memory and emits only its
top pairs. Movies are indexed by descending popularity (the ``number`` column), so a like delta-encodes to one or
two bytes and a movie's fan count can be looked up from its index.

Two kinds of hot key are handled separately. Very popular movies are sharded across tiles, and their partial counts
are summed. The few heavy users, whose pairs would outnumber everyone else's, are encoded in a bitmask per movie,
so their contribution to a pair's count is the popcount of the bitwise AND of its two masks.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.matrices import rank_within_groups
from reelrank.functions.varints import pack_lists, decode_varint_lists
from reelrank.functions.vectors import SCORE_DECIMALS, round_score, array_from_template
from reelrank.operators.cells import LengthBands
from reelrank.operators.ranking import add_row_numbers, top_k
from reelrank.operators.search import search_top_k
from reelrank.operators.skew import (
    Spread,
    deal_out,
    join_lookup,
    shard_count,
    shard_id_for_value,
    task_count,
)
from reelrank.operators.tiles import Ranking
from reelrank.sources.scratch import create_local_df, materialize

_PAIR_COLUMNS = ("movie_id", "n_fans", "other_movie_id", "n_other_fans")
_INDEXED_PAIR_COLUMNS = ("number", "n_fans", "other_number", "n_other_fans")
_COUNT_COLUMNS = (*_INDEXED_PAIR_COLUMNS, "n_counted", "n_masked")


@dataclass(frozen=True)
class CoLikeSizes:
    """Partitioning settings, none of which affect the result. A bitmask is a bigint, so it holds up to 63 users."""

    pairs_per_tile: int = 2_000_000
    likes_per_array: int = 50_000
    masked_above: int = 2_000
    max_masked_users: int = 63


def top_k_co_liked(
    likes: DataFrame, k: int, config: CoLikeSizes = CoLikeSizes()
) -> DataFrame:
    """Return (movie_id, rank, other_movie_id, n_both, similarity) from distinct (user_id, movie_id) likes.

    Pairs are ranked by the cosine similarity of their fan sets, with ties broken by the lower id.
    """
    likes = materialize(likes)
    activity = materialize(likes.groupBy("user_id").agg(F.count("*").alias("n_likes")))
    heavy_users = activity.filter(F.col("n_likes") > config.masked_above).orderBy(
        F.desc("n_likes"), "user_id"
    )
    user_bits = [
        (user.user_id, 1 << i)
        for i, user in enumerate(heavy_users.take(config.max_masked_users))
    ]
    masked = F.broadcast(
        create_local_df(likes.sparkSession, user_bits, "user_id bigint, bit bigint")
    )
    movies = materialize(
        likes.join(masked, "user_id", "left")
        .groupBy("movie_id")
        .agg(F.count("*").alias("n_fans"), F.zeroifnull(F.bit_or("bit")).alias("mask"))
    )

    pairs = _top_k_counted_pairs(
        likes.join(masked, "user_id", "left_anti"),
        activity.join(masked, "user_id", "left_anti"),
        movies,
        k,
        config,
    )
    if user_bits:
        # Deduplicate by taking the max: if both paths find a pair, the counted path has the complete count.
        pairs = pairs.unionByName(_top_k_masked_pairs(movies, len(user_bits), k))
        pairs = pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("n_both").alias("n_both"))
    order = [round_score("similarity").desc(), "other_movie_id"]
    top_pairs = top_k(
        pairs.withColumn("similarity", _similarity()), ["movie_id"], order, k
    )
    return top_pairs.select(
        "movie_id", "rank", "other_movie_id", "n_both", "similarity"
    )


def _similarity() -> Column:
    return F.col("n_both") / F.sqrt(
        F.col("n_fans").cast("double") * F.col("n_other_fans")
    )


def _top_k_counted_pairs(
    likes: DataFrame,
    activity: DataFrame,
    movies: DataFrame,
    k: int,
    config: CoLikeSizes,
) -> DataFrame:
    """Return at least each movie's top ``k`` pairs among those with a common fan in ``likes``, with complete counts.

    Tiles form a grid, with rows partitioned by source movie and columns by neighbour movie. Multiple columns are
    used only when a user's likes exceed the array size limit.
    """
    like_count = F.col("n_likes").cast("double")
    stats = activity.agg(
        F.sum(like_count), F.sum(like_count * like_count), F.max(like_count)
    ).first()
    n_likes, n_pairs, max_likes = (stat or 1 for stat in stats)
    n_tasks = task_count(
        likes.sparkSession, n_pairs, config.pairs_per_tile / 8, config.pairs_per_tile
    )
    n_columns = math.ceil(max_likes / config.likes_per_array)
    n_rows = math.ceil(max(n_tasks, n_pairs / config.pairs_per_tile) / n_columns)

    indexed, _ = add_row_numbers(movies, "number", [F.desc("n_fans"), "movie_id"])
    fan_counts = _FanCounts.of(indexed, per_shard=math.ceil(n_likes / n_rows))
    sharded = indexed.withColumn(
        "n_shards", shard_count(F.col("n_fans"), fan_counts.per_shard)
    )
    column = shard_id_for_value("movie_id", F.lit(n_columns)).alias("column")
    entries = join_lookup(likes, sharded, "movie_id").select(
        "user_id", column, "number", "mask", "n_shards"
    )
    like_lists = (
        Spread("user_id", n_likes, hot=[])
        .dealt(entries, "user_id", "column")
        .groupBy("user_id", "column")
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "mask", "n_shards"))).alias(
                "movies"
            )
        )
    )
    pack = F.arrow_udf(pack_lists, "binary")
    indices = F.col("movies.number")
    neighbours = like_lists.withColumns(
        {
            "gaps": F.arrow_udf(_delta_encode, "binary")(indices),
            "masks": pack("movies.mask"),
        }
    )
    if n_columns > 1:
        neighbours = join_lookup(
            like_lists.drop("column"), neighbours.drop("movies"), "user_id"
        )

    row = shard_id_for_value(
        F.struct("number", shard_id_for_value("user_id")), F.lit(n_rows)
    )
    tile = (row.cast("bigint") * n_columns + F.col("column")).alias("tile")
    tiles = neighbours.select("*", F.inline("movies")).select(
        tile, "number", "mask", "gaps", "masks"
    )
    counts = deal_out(tiles, "tile", n_tasks).applyInArrow(
        lambda table: _count_pairs_in_tile(table, k, fan_counts),
        ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS),
    )
    pairs = counts.groupBy(*_INDEXED_PAIR_COLUMNS).agg(
        (F.sum("n_counted") + F.max("n_masked")).alias("n_both")
    )
    top_pairs = top_k(
        pairs, ["number"], [round_score(_similarity()).desc()], k, with_ties=True
    )
    ids = indexed.select("number", "movie_id")
    with_ids = join_lookup(
        join_lookup(top_pairs, ids, "number"),
        ids.toDF("other_number", "other_movie_id"),
        "other_number",
    )
    return with_ids.select(*_PAIR_COLUMNS, "n_both")


class _FanCounts(NamedTuple):
    """A run-length encoded lookup from movie index to ``n_fans``. A movie gets one shard per ``per_shard`` fans.

    Stores each distinct count with its first index. The distinct counts sum to at most the total number of likes,
    so there are fewer than sqrt(2 * total likes) entries.
    """

    firsts: np.ndarray
    n_fans: np.ndarray
    per_shard: int

    @classmethod
    def of(cls, indexed_movies: DataFrame, per_shard: int) -> "_FanCounts":
        runs = (
            indexed_movies.groupBy("n_fans")
            .agg(F.min("number").alias("first"))
            .toArrow()
            .sort_by("first")
        )
        return cls(runs["first"].to_numpy(), runs["n_fans"].to_numpy(), per_shard)

    def at(self, indices: np.ndarray) -> np.ndarray:
        return self.n_fans[self.firsts.searchsorted(indices, side="right") - 1]


def _delta_encode(ascending: pa.Array) -> pa.Array:
    """Encode each sorted list as varints: its first value, followed by the deltas between consecutive values."""
    values = ascending.flatten().to_numpy()
    sizes = pc.list_value_length(ascending).to_numpy()
    deltas = np.diff(values, prepend=0)
    offsets = np.append(0, sizes.cumsum())
    deltas[offsets[:-1]] = values[offsets[:-1]]
    return pack_lists(pa.LargeListArray.from_arrays(offsets, deltas))


def _delta_decode(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    deltas, sizes = decode_varint_lists(packed)
    prefix_sums = deltas.cumsum()
    starts = sizes.cumsum() - sizes
    return prefix_sums - np.repeat(prefix_sums[starts] - deltas[starts], sizes), sizes


def _count_common_fans(tile: pa.Table) -> tuple[np.ndarray, ...]:
    """Return the tile's sorted pairs as (index, other index, counted fans, masked fans), excluding self-pairs."""
    neighbours, sizes = _delta_decode(tile["gaps"].combine_chunks())
    sources, first_positions, inverse = np.unique(
        tile["number"].to_numpy(), return_index=True, return_inverse=True
    )
    n_columns = neighbours.max() + 1
    pair_keys = np.repeat(inverse * n_columns, sizes) + neighbours
    pair_keys, n_counted = np.unique(
        pair_keys[np.repeat(sources[inverse], sizes) != neighbours], return_counts=True
    )
    rows, cols = np.divmod(pair_keys, n_columns)

    masks = tile["mask"].to_numpy()[first_positions]
    n_masked = np.zeros_like(n_counted)
    if masks.any():
        neighbour_masks, _ = decode_varint_lists(tile["masks"].combine_chunks())
        n_masked += np.bitwise_count(
            masks[rows]
            & neighbour_masks[pc.index_in(cols, pa.array(neighbours)).to_numpy()]
        )
    return sources[rows], cols, n_counted, n_masked


def _count_pairs_in_tile(tile: pa.Table, k: int, fan_counts: _FanCounts) -> pa.Table:
    """Return the tile's top pairs for unsharded movies, and all partial counts for sharded movies."""
    indices, other_indices, n_counted, n_masked = _count_common_fans(tile)
    n_fans = fan_counts.at(indices)
    n_other_fans = fan_counts.at(other_indices)
    similarity = (n_counted + n_masked) / np.sqrt(n_fans * n_other_fans.astype(float))

    # A composite integer key sorts by movie, then by descending similarity. Ties stay in neighbour index order.
    scale = 10**SCORE_DECIMALS
    keys = (2 * np.sign(np.diff(indices, prepend=-1)).cumsum()) * scale - np.rint(
        similarity * scale
    ).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    # Index order matches id order only for equal fan counts, so any such run within a tie could rank first.
    runs = np.logical_or(
        np.diff(keys[order], prepend=-1), np.diff(n_other_fans[order], prepend=-1)
    ).cumsum()
    n_better = rank_within_groups(indices) - rank_within_groups(keys[order])
    should_emit = n_fans > fan_counts.per_shard
    should_emit[order[n_better + rank_within_groups(runs) <= k]] = True
    columns = indices, n_fans, other_indices, n_other_fans, n_counted, n_masked
    return pa.table([values[should_emit] for values in columns], names=_COUNT_COLUMNS)


def _top_k_masked_pairs(movies: DataFrame, n_bits: int, k: int) -> DataFrame:
    """Return each movie's top pairs counting only masked users. Exact for pairs with no other common fans.

    Movies with the same (mask, n_fans) signature are equivalent here, so each signature is queried once and only
    its lowest movie ids are candidates. The search keeps ``k + 1`` results to allow for self-matches.
    """
    signatures = movies.filter(F.col("mask") != 0).withColumn(
        "query_id", F.concat_ws(":", "mask", "n_fans")
    )
    vector = array_from_template("getbit(mask, {axis}) / sqrt(n_fans)", n_bits).alias(
        "vector"
    )
    matches = search_top_k(
        signatures.select("query_id", "mask", "n_fans")
        .distinct()
        .select("query_id", vector),
        top_k(signatures, ["query_id"], ["movie_id"], k + 1).select(
            F.col("movie_id").alias("item_id"), vector
        ),
        Ranking(k + 1, SCORE_DECIMALS, above=0.0),
        LengthBands,
    )
    other_movies = movies.select("movie_id", "n_fans", "mask").toDF(
        "other_movie_id", "n_other_fans", "other_mask"
    )
    neighbours = join_lookup(
        matches.withColumnRenamed("item_id", "other_movie_id"),
        other_movies,
        "other_movie_id",
    )
    pairs = join_lookup(signatures, neighbours, "query_id").filter(
        F.col("movie_id") != F.col("other_movie_id")
    )
    n_both = F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))).cast("bigint")
    return pairs.select(*_PAIR_COLUMNS, n_both.alias("n_both"))
