"""Edge cases and brute-force comparisons of the reusable operators."""

import math

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from offerlytics.functions.columns import percent_share, student_t_p_value
from offerlytics.operators.intervals import interval_sums
from tests.helpers import close

SLOW = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def test_p_values(spark):
    df = spark.createDataFrame([(0.5, 10), (0.8, 5), (0.3, 2), (None, 9)], "r double, n long")
    got = [r["p"] for r in df.select(student_t_p_value("r", "n").alias("p")).collect()]
    assert close(got[0], 0.141113, 1e-5) and close(got[1], 0.104088, 1e-5)
    assert got[2] is None and got[3] is None


def test_share_rounds_half_to_even(spark):
    row = spark.range(1).select(percent_share(F.lit(17), F.lit(2000)).alias("s")).collect()[0]
    assert row["s"] == 0.8


@SLOW
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.floats(-50, 50, allow_nan=False)),
                max_size=40),
       st.lists(st.tuples(st.integers(0, 2), st.integers(0, 60), st.integers(0, 30)), min_size=1, max_size=10))
def test_interval_sums_match_brute_force(spark, points, intervals):
    pts = spark.createDataFrame([(f"k{k}", float(t), v) for k, t, v in points] or [("k9", 0.0, 0.0)],
                                "key string, t double, v double")
    ivs = [(f"k{k}", i, float(s), float(s + w)) for i, (k, s, w) in enumerate(intervals)]
    ivdf = spark.createDataFrame(ivs, "key string, interval_id long, start double, end double")
    got = {r["interval_id"]: r["v"] for r in interval_sums(pts, ivdf, ["key"], "t", ["v"], block_width=7.0).collect()}
    for key, iid, s, e in ivs:
        want = sum(v for k, t, v in points if f"k{k}" == key and s <= t <= e)
        assert math.isclose(got[iid], want, abs_tol=1e-6)
