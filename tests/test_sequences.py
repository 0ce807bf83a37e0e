"""Ranges of an order key, against Python's own search."""

from bisect import bisect_left

import pytest
from pyspark.sql import functions as F

from vaxlake.operators.sequences import bucket_of


@pytest.mark.parametrize("cuts", [1, 2, 3, 7, 8, 300])
def test_bucket_of_counts_the_cut_points_below(spark, cuts):
    bounds = [3 * i for i in range(cuts)]
    rows = spark.range(-2, 3 * cuts + 2).select("id", bucket_of(F.col("id"), bounds).alias("b")).collect()
    assert [r.b for r in rows] == [bisect_left(bounds, r.id) for r in rows]
