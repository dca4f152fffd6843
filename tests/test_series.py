import json
import math

import pytest
from pyspark.sql import functions as F


def test_python_fixed_rounding(spark):
    import random

    from fieldbook.functions.numbers import python_fixed

    rnd = random.Random(3)
    vals = [0.125, 0.1915, 19.15, 2.675, -0.05, -0.0001, 0.0, 1234.5, 1235.5, -5.0, 1e7 + 0.5]
    vals += [round(rnd.uniform(-2, 2), rnd.choice([2, 3, 4])) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = df.select("v", python_fixed(F.col("v") * 100, 1).alias("p"), python_fixed(F.col("v") * 1000, 0, True).alias("c")).collect()
    for r in got:
        assert r["p"] == "{:.1f}".format(r["v"] * 100), r
        assert r["c"] == "{:,.0f}".format(r["v"] * 1000), r
