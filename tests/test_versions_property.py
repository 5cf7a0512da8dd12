"""Latest-version selection against a brute-force version on generated rows with
null keys, NaN and null values, exact repeats and ties at the latest release."""

from __future__ import annotations

import math
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climaframe.operators.versions import latest_versions

SCHEMA = "iso_code string, year int, value double, released_at timestamp_ntz"

RELEASES = [datetime(2020, 1, 1), datetime(2021, 6, 1, 12, 0, 0, 500), datetime(2022, 3, 4)]

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB", "AAA ", None]),
        st.sampled_from([1990, 2000, None]),
        st.sampled_from([1.0, 2.0, -0.5, float("nan"), None]),
        st.sampled_from(RELEASES),
    ),
    max_size=25,
)


def _key(v):
    return "NaN" if isinstance(v, float) and math.isnan(v) else v


def brute_force(rows):
    keyed = [r for r in rows if r[0] is not None and r[1] is not None]
    newest = {}
    for iso, year, _, released in keyed:
        newest[(iso, year)] = max(newest.get((iso, year), released), released)
    return {tuple(_key(v) for v in r) for r in keyed if r[3] == newest[(r[0], r[1])]}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_latest_versions_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = [tuple(_key(v) for v in r) for r in latest_versions(df).collect()]
    assert len(got) == len(set(got)), "exact repeats must collapse"
    assert set(got) == brute_force(rows)
