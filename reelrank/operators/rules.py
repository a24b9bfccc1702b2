"""Frequent itemset and association rule mining over genres."""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators.catalogue import genre_sets
from reelrank.operators.skew import Spread, join_lookup, shuffle_partitions
from reelrank.sources.scratch import create_local_df, materialize


@dataclass(frozen=True)
class FrequentItemsets:
    """Itemsets mined from ``n_baskets`` baskets, as (genres, n_holding) rows.

    ``genres`` is sorted and ``n_holding`` is the support count. Every subset of an itemset is also included.
    """

    sets: DataFrame
    n_baskets: int

    def rules(self, min_confidence: float) -> DataFrame:
        """Return single-consequent rules as (antecedent, consequent, n_holding, support, confidence, lift)."""
        candidates = self.sets.filter(F.size("genres") > 1).withColumn(
            "consequent", F.explode("genres")
        )
        candidates = candidates.withColumn(
            "antecedent", F.array_remove("genres", F.col("consequent"))
        )
        antecedents = self.sets.toDF("antecedent", "n_antecedent")
        singletons = self.sets.filter(F.size("genres") == 1).select(
            F.get("genres", 0), "n_holding"
        )
        with_counts = join_lookup(candidates, antecedents, "antecedent")
        with_counts = join_lookup(
            with_counts, singletons.toDF("consequent", "n_consequent"), "consequent"
        )
        confidence = F.col("n_holding") / F.col("n_antecedent")
        return with_counts.filter(confidence >= min_confidence).select(
            "antecedent",
            "consequent",
            "n_holding",
            (F.col("n_holding") / self.n_baskets).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("n_consequent") / self.n_baskets)).alias("lift"),
        )


def mine_frequent_itemsets(baskets: DataFrame, min_support: float) -> FrequentItemsets:
    """Run FP-growth on the ``basket`` arrays to find itemsets of any size that meet ``min_support``."""
    baskets = materialize(baskets.select("basket").dropna())
    n_baskets = baskets.count()
    if n_baskets == 0:
        return FrequentItemsets(
            create_local_df(
                baskets.sparkSession, [], "genres array<string>, n_holding bigint"
            ),
            0,
        )
    # Lower the threshold slightly: MLlib uses ceil(support * baskets), and in floating point 0.07 * 100 exceeds 7.
    model = FPGrowth(itemsCol="basket", minSupport=min_support * (1 - 1e-12)).fit(
        baskets
    )
    itemsets = model.freqItemsets.filter(F.col("freq") / n_baskets >= min_support)
    itemsets = itemsets.select(
        F.sort_array("items").alias("genres"), F.col("freq").alias("n_holding")
    )
    return FrequentItemsets(materialize(itemsets), n_baskets)


def mine_bounded_itemsets(
    items: DataFrame, basket_col: str, min_support: float, max_size: int
) -> FrequentItemsets:
    """Mine frequent itemsets of up to ``max_size`` genres from distinct (``basket_col``, genre) rows.

    FP-growth has no size limit and enumerates nearly every subset when baskets are dense. This uses Apriori
    (Agrawal and Srikant, 1994) instead, extending only frequent itemsets, one genre at a time. Infrequent
    genres are pruned first, and identical baskets are then collapsed into one weighted row.
    """
    items = materialize(items)
    n_baskets = items.select(basket_col).distinct().count()
    is_frequent = F.col("n_holding") / max(n_baskets, 1) >= min_support
    frequent_genres = (
        items.groupBy("genre").agg(F.count("*").alias("n_holding")).filter(is_frequent)
    )
    partitioner = Spread(basket_col, items.count(), hot=[])
    baskets = materialize(
        partitioner.dealt(
            join_lookup(items, materialize(frequent_genres), "genre", "left_semi"),
            basket_col,
        )
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_list("genre")).alias("later"))
        .groupBy("later")
        .count()
    )
    # Each row holds a candidate itemset (``genres``) and the basket's remaining genres that can extend it (``later``).
    candidates = baskets.repartition(shuffle_partitions(items.sparkSession), "later")
    candidates = candidates.withColumn("genres", F.array().cast("array<string>"))

    itemsets_by_size = []
    for _ in range(max_size):
        candidates = candidates.select(
            "*", F.posexplode("later").alias("place", "genre")
        ).select(
            F.array_append("genres", F.col("genre")).alias("genres"),
            F.slice("later", F.col("place") + 2, F.size("later")).alias("later"),
            "count",
        )
        support_counts = candidates.groupBy("genres").agg(
            F.sum("count").alias("n_holding")
        )
        itemsets_by_size.append(materialize(support_counts.filter(is_frequent)))
        candidates = join_lookup(
            candidates, itemsets_by_size[-1], "genres", "left_semi"
        )
    return FrequentItemsets(reduce(DataFrame.unionByName, itemsets_by_size), n_baskets)


def infer_missing_genres(movies: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (movie_id, genre, n_rules, confidence) for each genre that the rules imply but a movie lacks.

    The join key is the antecedent's first genre, so a movie joins only to rules that start with one of its genres.
    """
    movie_genres = genre_sets(movies).withColumn("first_genre", F.explode("genre_set"))
    candidates = join_lookup(
        movie_genres,
        rules.withColumn("first_genre", F.get("antecedent", 0)),
        "first_genre",
    )
    has_antecedent = F.size(F.array_except("antecedent", "genre_set")) == 0
    matching_rules = candidates.filter(
        has_antecedent & ~F.array_contains("genre_set", F.col("consequent"))
    )
    suggestions = matching_rules.groupBy("movie_id", F.col("consequent").alias("genre"))
    return suggestions.agg(
        F.count("*").alias("n_rules"), F.max("confidence").alias("confidence")
    )
