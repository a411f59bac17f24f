"""Property checks of the row-wise features against plain Python definitions."""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from creditlens.functions import row_mean, row_std, row_sum_zero_missing, smoothed_ratio

values = st.one_of(st.none(), st.just(-1.0), st.just(0.0),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
rows = st.lists(st.tuples(values, values, values), min_size=1, max_size=40)


def _ratio(a, b):
    if a is None or b is None:
        return None
    d = b + 1.0
    if d == 0:
        return math.inf if a > 0 else -math.inf if a < 0 else None
    return a / d


def _close(x, y):
    if x is None or y is None:
        return x is None and y is None
    if math.isinf(x) or math.isinf(y):
        return x == y
    return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_row_features_match_python(spark, data):
    df = spark.createDataFrame(data, "a double, b double, c double")
    out = df.select(smoothed_ratio("a", "b").alias("r"), row_mean(["a", "b", "c"]).alias("m"),
                    row_std(["a", "b", "c"]).alias("s"),
                    row_sum_zero_missing(["a", "b", "c"], "double").alias("t")).collect()
    for (a, b, c), got in zip(data, out):
        present = [v for v in (a, b, c) if v is not None]
        assert _close(got["r"], _ratio(a, b))
        assert _close(got["m"], statistics.fmean(present) if present else None)
        expected_std = statistics.stdev(present) if len(present) > 1 else None
        if expected_std is not None and got["s"] is not None:
            assert math.isclose(got["s"], expected_std, rel_tol=1e-7, abs_tol=1e-6)
        else:
            assert got["s"] is None and expected_std is None
        assert _close(got["t"], sum(present) if present else 0.0)
