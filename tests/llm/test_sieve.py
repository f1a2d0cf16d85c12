"""Test the bitmap-prefiltered join against a regular Spark join."""

import pytest

from marketframe.llm import sieve
from tests.support import to_multiset


@pytest.mark.parametrize(
    ("how", "n_bits"), [("left", 2**26), ("left", 16), ("inner", 2**26), ("inner", 1)]
)
def test_matches_regular_join_regardless_of_bitmap_saturation(
    spark, monkeypatch, how, n_bits
):
    monkeypatch.setattr(sieve, "SIEVE_BITS", n_bits)
    left_df = spark.range(-300, 900).selectExpr(
        "nullif(id % 500, 7) AS doc_id", "string(id % 500) AS text"
    )
    right_df = spark.range(-90, 700, 9).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "array(id) AS spans"
    )
    actual = sieve.prefiltered_join(left_df, right_df, ["doc_id"], how)
    expected = left_df.join(right_df, "doc_id", how)
    columns = ["doc_id", "text", "spans[0]"]
    assert actual.columns == expected.columns
    assert to_multiset(actual.selectExpr(*columns)) == to_multiset(
        expected.selectExpr(*columns)
    )


def test_handles_empty_right_side(spark):
    right_df = spark.range(0).selectExpr("id", "true AS found")
    assert set(
        to_multiset(sieve.prefiltered_join(spark.range(2), right_df, ["id"]))
    ) == {(0, None), (1, None)}
