"""Column expressions for titles and genres.

Genres are not normalised: whitespace and case are preserved, and an empty string counts as a genre.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"

# Valid genre names in the movie catalogue.
STANDARD_GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children's",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)


def genre_list(genres: Column | str = "genres") -> Column:
    """Split a genres string into an array, preserving order and duplicates; null for null input."""
    return F.split(genres, "\\" + SEPARATOR, -1)


def genre_set(genres: Column | str = "genres") -> Column:
    """Return the distinct genres in a genres string, sorted by code point."""
    return F.sort_array(F.array_distinct(genre_list(genres)))


def canonical_genre_string(genre_array: Column | str) -> Column:
    """Sort and join genres into a string that is independent of their input order."""
    return F.array_join(F.sort_array(genre_array), SEPARATOR)


def genre_counts(genre_array: Column) -> Column:
    """Return a map from each genre to its occurrence count."""
    names = F.array_distinct(genre_array)
    counts = F.transform(
        names,
        lambda name: F.size(genre_array) - F.size(F.array_remove(genre_array, name)),
    )
    return F.map_from_arrays(names, counts.cast("array<double>"))


def has_only_standard_genres(genres: Column | str = "genres") -> Column:
    """Check whether every genre is in ``STANDARD_GENRES``; null for null input."""
    return F.forall(genre_list(genres), lambda genre: genre.isin(*STANDARD_GENRES))


def genre_novelty(genre_array: Column, selected_genres: Column) -> Column:
    """Return the fraction of a movie's genres missing from the most similar array in ``selected_genres``.

    The measure is intentionally asymmetric: Drama has zero novelty after Drama|War, but Drama|War has positive
    novelty after Drama. A movie without genres has zero novelty and, once selected, overlaps with no other movie.
    """
    overlaps = F.transform(
        selected_genres,
        lambda other: F.array_size(F.array_intersect(genre_array, other)),
    )
    max_overlap = F.coalesce(F.array_max(overlaps), F.lit(0))
    return F.coalesce(
        1 - F.try_divide(max_overlap, F.array_size(genre_array)), F.lit(0.0)
    )


def release_year(title: Column | str = "title") -> Column:
    """Extract the year from the first ``(YYYY)`` in the title (ASCII digits only); null if there is no match."""
    return F.regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")
