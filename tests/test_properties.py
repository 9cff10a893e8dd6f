"""Properties of the operators over generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from statcube.operators import revisions, windows

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 1)))


@SETTINGS
@given(st.lists(values, min_size=1, max_size=30), st.integers(min_value=1, max_value=6))
def test_row_and_range_frames_agree_without_gaps(spark, series, n):
    df = spark.createDataFrame([("s", i, v) for i, v in enumerate(series)], "s string, p int, v double")
    by_rows = {r.p: r.ye for r in windows.trailing_sum(df, ["s"], ["p"], {"v": "ye"}, n).collect()}
    by_range = {r.p: r.ye for r in windows.trailing_sum(df, ["s"], ["p"], {"v": "ye"}, n, "range").collect()}
    assert by_rows.keys() == by_range.keys()
    for p in by_rows:
        a, b = by_rows[p], by_range[p]
        assert (a is None and b is None) or abs(a - b) < 1e-6


releases = [dt.datetime(2024, m, 1) for m in (1, 2, 3)]
rows = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.sampled_from(releases),
                          st.integers(min_value=1, max_value=5), values), min_size=1, max_size=25)


@SETTINGS
@given(rows, st.randoms(use_true_random=False), st.integers(min_value=1, max_value=4))
def test_current_values_ignore_order_and_batches(spark, data, rnd, n_batches):
    # Made-up landings: landing time follows the message number.
    full = [(k, p, p + dt.timedelta(days=m), m, v) for k, p, m, v in data]
    schema = "key string, prepared_at timestamp, landed_at timestamp, message_id long, obs_value double"
    expected = sorted(revisions.current_with_counts(spark.createDataFrame(full, schema), ["key"]).collect())
    shuffled = list(full)
    rnd.shuffle(shuffled)
    parts = [shuffled[i::n_batches] for i in range(n_batches)]
    tables = [revisions.version_table(spark.createDataFrame(part, schema), ["key"]) for part in parts if part]
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    merged = revisions.merge_versions(revisions.combine_versions(union, ["key"]), ["key"])
    assert sorted(merged.collect()) == expected


codes = st.lists(st.one_of(st.none(), st.text(alphabet="ABCXYZ0123456789_-", min_size=1, max_size=6)),
                 min_size=7, max_size=7)
