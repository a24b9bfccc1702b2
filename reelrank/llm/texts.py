"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))
