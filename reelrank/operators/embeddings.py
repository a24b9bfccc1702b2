"""Genre embeddings, and the movie and user embeddings derived from them."""

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.genres import genre_list
from reelrank.functions.vectors import array_from_template
from reelrank.operators.passes import compute_in_batches
from reelrank.operators.skew import join_lookup, join_salted
from reelrank.settings import GenreVectorSettings
from reelrank.sources.scratch import materialize

MAX_VOCABULARY = 2_000_000


def fit_genre_vectors(
    movies: DataFrame,
    settings: GenreVectorSettings,
    max_vocabulary: int = MAX_VOCABULARY,
) -> DataFrame:
    """Fit skip-gram embeddings with each movie's genre list as a sentence. Return (genre, n_occurrences, vector).

    Raises ``ValueError`` for more than ``max_vocabulary`` genres, as MLlib collects and broadcasts its vocabulary.
    """
    sentences = movies.filter(F.col("genres").isNotNull()).select(
        genre_list().alias("pieces")
    )
    occurrences = sentences.select(F.explode("pieces").alias("genre")).groupBy("genre")
    genres = materialize(occurrences.agg(F.count("*").alias("n_occurrences")))
    n_genres, n_words = genres.agg(F.count("*"), F.sum("n_occurrences")).first()
    if n_genres == 0:
        return genres.withColumn("vector", F.lit(None).cast("array<double>"))
    if n_genres > max_vocabulary:
        raise ValueError(
            f"the catalogue has {n_genres} genres, and vectors can be learned for {max_vocabulary}"
        )

    model = Word2Vec(
        inputCol="pieces",
        vectorSize=settings.size,
        windowSize=settings.window,
        minCount=0,
        numPartitions=settings.partitions,
        seed=settings.seed,
    ).fit(sentences)
    embeddings = join_lookup(
        genres, model.getVectors().withColumnRenamed("word", "genre"), "genre"
    )
    return embeddings.select(
        "genre", "n_occurrences", vector_to_array("vector").alias("vector")
    )


def with_genre_embeddings(
    df: DataFrame, genre_vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Add ``n_genres``, ``n_known`` and ``vector``, the mean embedding of the tokens in ``genres``.

    Out-of-vocabulary tokens count as zero vectors, and null genres produce a zero vector. Each distinct genres
    string is embedded once, so equal strings get bitwise identical vectors.
    """
    tokens = df.select("genres").distinct().withColumn("genre", F.explode(genre_list()))
    token_vectors = join_lookup(
        tokens, genre_vectors.select("genre", "vector"), "genre", "left"
    )
    means = token_vectors.groupBy("genres").agg(
        F.count("*").cast("int").alias("n_genres"),
        F.count("vector").cast("int").alias("n_known"),
        array_from_template("avg(coalesce(vector[{axis}], 0D))", vector_size).alias(
            "vector"
        ),
    )
    embedded = join_lookup(df, means, "genres", "left").fillna(
        {"n_genres": 0, "n_known": 0}
    )
    return embedded.withColumn(
        "vector", F.coalesce("vector", F.array_repeat(F.lit(0.0), vector_size))
    )


def mean_profiles(
    ratings: DataFrame, movie_vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Return (user_id, n_ratings, profile), where the profile is the unweighted mean of the rated movies' vectors."""
    rated = join_salted(ratings, movie_vectors.select("movie_id", "vector"), "movie_id")
    profile = array_from_template("avg(vector[{axis}])", vector_size)
    return rated.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), profile.alias("profile")
    )


def mean_profiles_in_batches(
    ratings: DataFrame, movie_vectors: DataFrame, vector_size: int
) -> DataFrame:
    """Compute ``mean_profiles`` over full stored tables.

    Users are processed in batches because the partial aggregates are larger than the ratings themselves.
    """
    return compute_in_batches(
        ratings,
        "user_id",
        lambda batch: mean_profiles(batch, movie_vectors, vector_size),
    )
