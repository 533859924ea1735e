"""Exact quartiles against NumPy on rows that the test builds."""

import random

import numpy as np
import pytest

from veracity.operators.explore import numeric_summary


def test_summary_equals_numpy(spark):
    rng = random.Random(4)
    rows = [(rng.choice([1.0, 2.0, 2.0, 5.0, None]), rng.gauss(0, 1e3), None, 7 if i == 3 else None)
            for i in range(997)]
    df = spark.createDataFrame(rows, "ties double, spread double, nothing double, single int")
    found = {r.column_name: r for r in numeric_summary([(df, ["ties", "nothing"]), (df, ["spread", "single"])]).collect()}
    assert len(found) == 4
    for i, name in ((0, "ties"), (1, "spread")):
        values = np.array([r[i] for r in rows if r[i] is not None])
        expected = [len(values), values.min(), *np.percentile(values, [25, 50, 75]), values.max(),
                    values.mean(), values.std(ddof=1)]
        assert list(found[name])[1:] == pytest.approx(expected, rel=1e-9)
    assert list(found["single"])[1:] == [1, 7, 7, 7, 7, 7, 7, None]
    assert list(found["nothing"])[1:] == [0] + [None] * 7
