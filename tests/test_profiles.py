"""Tests that column profiling depends only on which values are null."""

from reelrank.operators.quality import profile_columns, mask_values
from reelrank.sources.scratch import create_local_df
from tests.support import to_tuples


def test_masking_values_preserves_column_profile(spark):
    df = create_local_df(
        spark,
        [(1, 7, "a"), (2, None, ""), (3, 9, None)],
        "id bigint, age int, zip_code string",
    )
    masked_df = mask_values(df, "id")
    assert sorted(to_tuples(masked_df)) == [(1, 0, "0"), (2, None, "0"), (3, 0, None)]
    assert to_tuples(profile_columns(masked_df)) == to_tuples(profile_columns(df))
