"""Column expressions for the ``gender``, ``age`` and ``occupation`` of users and new-user requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid codes, as documented. Each age code is the lower bound of its band.
GENDERS = ("F", "M")
AGE_BANDS = (1, 18, 25, 35, 45, 50, 56)
OCCUPATIONS = range(21)


def has_valid_gender() -> Column:
    """Check whether ``gender`` exactly matches a valid code; false for null."""
    return F.col("gender").isNotNull() & F.col("gender").isin(*GENDERS)


def has_valid_occupation() -> Column:
    """Check whether ``occupation`` is a valid code; false for null."""
    return F.col("occupation").isNotNull() & F.col("occupation").between(
        OCCUPATIONS[0], OCCUPATIONS[-1]
    )


def is_encodable() -> Column:
    """Check whether the demographics can be encoded as features. Any non-null age is accepted."""
    return has_valid_gender() & F.col("age").isNotNull() & has_valid_occupation()


def age_band() -> Column:
    """Return the largest age code <= ``age``, or null if ``age`` is null or below the lowest code."""
    return F.coalesce(
        *(F.when(F.col("age") >= code, code) for code in reversed(AGE_BANDS))
    )
