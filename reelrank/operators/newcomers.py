"""Evaluate cold-start recommendations using held-out users and movies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.ratings import has_rating, is_liked
from reelrank.functions.vectors import round_score
from reelrank.operators.ranking import collect_in_rank_order, top_k
from reelrank.operators.skew import join_lookup, join_salted
from reelrank.settings import Settings
from reelrank.sources.scratch import materialize


def evaluate_segment_recommendations(
    segments: DataFrame,
    members: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add each ``segment``'s recommendations, with holdout hits and RMSE for the segment and the global baseline.

    ``members`` has (user_id, segment, is_hidden). A hit is a held-out user liking a recommended movie. Both RMSEs
    cover only held-out ratings of movies that have a training mean in the segment. Ratings are scanned once, and
    everything else is derived from totals with at most one row per segment and movie.
    """
    k = settings.lists.length
    has_min_ratings = F.col("n_known") >= settings.cold_start.segment_min_ratings
    totals = materialize(
        _aggregate_segment_totals(members, ratings, movies, settings.liked_from)
    )
    mean = F.try_divide("known_stars", "n_known")
    order = [mean.desc(), "movie_id"]

    segment_recs = top_k(totals.filter(has_min_ratings), ["segment"], order, k).groupBy(
        "segment"
    )
    segment_recs = segment_recs.agg(
        collect_in_rank_order("movie_id").alias("movie_ids"),
        F.sum("n_fans").alias("n_hits"),
    )
    global_totals = totals.groupBy("movie_id").agg(
        *(F.sum(name).alias(name) for name in ("n_known", "known_stars"))
    )
    global_recs = [
        movie.movie_id
        for movie in global_totals.filter(has_min_ratings).orderBy(*order).take(k)
    ]

    with_baseline = totals.join(
        global_totals.select("movie_id", mean.alias("pooled_mean")), "movie_id"
    )
    metrics = with_baseline.groupBy("segment").agg(
        F.sum(F.when(F.col("movie_id").isin(global_recs), F.col("n_fans"))).alias(
            "overall_hits"
        ),
        _sum_scored(F.col("n_tested")).alias("n_scored"),
        _prediction_rmse(mean).alias("rmse"),
        _prediction_rmse(F.col("pooled_mean")).alias("overall_rmse"),
    )
    sizes = members.groupBy("segment").agg(F.count_if("is_hidden").alias("n_hidden"))
    results = (
        segments.join(sizes, "segment", "left")
        .join(segment_recs, "segment", "left")
        .join(metrics, "segment", "left")
    )
    return results.select(
        *segments.columns,
        F.coalesce("movie_ids", F.array()).alias("movie_ids"),
        *(
            F.zeroifnull(name).alias(name)
            for name in ("n_hidden", "n_hits", "overall_hits", "n_scored")
        ),
        "rmse",
        "overall_rmse",
    )


def _aggregate_segment_totals(
    members: DataFrame, ratings: DataFrame, movies: DataFrame, like_threshold: int
) -> DataFrame:
    """Aggregate training rating totals and holdout rating statistics per segment and catalogue movie."""
    is_holdout = F.col("is_hidden")
    train_rating = F.when(~is_holdout, F.col("rating"))
    test_rating = F.when(is_holdout, F.col("rating"))
    rated = join_salted(ratings.filter(has_rating()), members, "user_id")
    totals = rated.groupBy("segment", "movie_id").agg(
        F.count(train_rating).alias("n_known"),
        F.sum(train_rating).alias("known_stars"),
        F.count(test_rating).alias("n_tested"),
        F.avg(test_rating).alias("tested_mean"),
        F.var_pop(test_rating).alias("tested_variance"),
        F.count_distinct(
            F.when(is_holdout & is_liked(like_threshold), F.col("user_id"))
        ).alias("n_fans"),
    )
    return totals.join(movies, "movie_id", "left_semi")


def _sum_scored(value: Column) -> Column:
    return F.sum(F.when(F.col("n_known") > 0, value))


def _prediction_rmse(prediction: Column) -> Column:
    """Return an aggregate expression for RMSE. Each movie's MSE is its rating variance plus the squared bias."""
    mse = F.col("tested_variance") + F.pow(F.col("tested_mean") - prediction, 2)
    return F.sqrt(
        F.try_divide(
            _sum_scored(F.col("n_tested") * mse), _sum_scored(F.col("n_tested"))
        )
    )


def count_audience_hits(
    movies: DataFrame, audiences: DataFrame, likes: DataFrame, eligible_users: DataFrame
) -> DataFrame:
    """Return each movie's audience, fan count, hits (fans in the audience) and expected hits for a random audience.

    ``audiences`` has (movie_id, rank, user_id, similarity) and is drawn from ``eligible_users``. A fan is an
    eligible user with at least one row for the movie in ``likes``.
    """
    pairs = likes.select("user_id", "movie_id").distinct()
    fans = materialize(join_lookup(pairs, eligible_users.select("user_id"), "user_id"))
    flagged = audiences.join(
        fans.withColumn("is_hit", F.lit(True)), ["user_id", "movie_id"], "left"
    )
    audience_lists = flagged.groupBy("movie_id").agg(
        collect_in_rank_order("user_id").alias("user_ids"),
        collect_in_rank_order(round_score("similarity")).alias("similarities"),
        F.count("is_hit").cast("int").alias("n_hits"),
    )
    fan_counts = fans.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    chance_hits = F.try_divide(
        F.col("n_fans") * F.array_size("user_ids"), F.lit(eligible_users.count())
    )
    results = movies.join(audience_lists, "movie_id", "left").join(
        fan_counts, "movie_id", "left"
    )
    return results.select(
        "movie_id",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("user_ids", "similarities")
        ),
        *(F.zeroifnull(name).alias(name) for name in ("n_fans", "n_hits")),
        F.zeroifnull(chance_hits).alias("chance_hits"),
    )
