"""Exact half-away-from-zero rounding of ratios, against Python fractions."""

from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from lapsewise.functions.numeric import exact_ratio, rint2


def _expected(n, d, multiplier):
    if n is None or d is None or d == 0:
        return None
    q = Fraction(multiplier) * Fraction(n) / Fraction(d) * 100
    sign = -1 if q < 0 else 1
    a = abs(q)
    k = int(a) + (1 if a - int(a) >= Fraction(1, 2) else 0)
    return Decimal(sign * k) / Decimal(100)


@pytest.mark.parametrize("as_sql", [True, False])
@pytest.mark.parametrize("multiplier", [1, 100])
def test_exact_ratio(spark, as_sql, multiplier):
    random.seed(7)
    rows = [(Decimal(random.randint(-10**9, 10**9)) / Decimal(10000), random.randint(-300, 300)) for _ in range(3000)]
    # Boundary cases: 23/160 and 1/32 as percentages, exact halves, nulls and a zero base.
    rows += [(Decimal(23), 160), (Decimal(1), 32), (Decimal("-0.005"), 1), (Decimal("0.005"), 1),
             (Decimal("12.3449996"[:9]), 1), (None, 3), (Decimal(5), 0), (Decimal(5), None)]
    df = spark.createDataFrame(rows, "n decimal(18,4), d int")
    expr = exact_ratio("n", "d", multiplier=multiplier) if as_sql else exact_ratio(F.col("n"), F.col("d"), multiplier=multiplier)
    for n, d, r in df.select("n", "d", expr.alias("r")).collect():
        assert r == _expected(n, d, multiplier), (n, d, r)


def test_rint2_matches_numpy(spark):
    import numpy as np

    values = [i / 1000 + 0.005 for i in range(-2000, 2000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(rint2("x")).collect()]
    assert got == [float(np.round(v, 2)) for v in values]
