"""Approximate summaries stay within their stated error of exact answers."""

import os

import pytest
from pyspark.sql import functions as F

from tremorcast.functions.text import normalize_region_code
from tremorcast.operators import events as ev
from tremorcast.operators import requests as R
from tremorcast.plans import events, requests
from tremorcast.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_keys_within_six_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.state: r for r in requests.approx_distinct_request_keys(spark, data_dir).collect()}
    classified, _ = requests.classified_requests(spark, data_dir)
    batch = classified.where(F.col("status_text").isin("not_found", "ok"))
    exact = batch.groupBy(F.col("state_text").alias("state")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("key_text").alias("k")
    ).collect()
    assert set(got) == {r.state for r in exact}
    for r in exact:
        assert got[r.state].requests == r.n
        assert abs(got[r.state].approx_keys - r.k) <= 0.06 * r.k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_magnitude_quantile_ranks_within_one_percent(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    got = {r.state: r for r in events.approx_magnitude_quantiles(spark, data_dir).collect()}
    live = ev.live_events(read_table(spark, data_dir, "quake_events"), ("state", "mag")).select(
        normalize_region_code(F.col("state")).alias("state"), "mag"
    ).where(F.col("state").isNotNull() & F.col("mag").isNotNull() & ~F.isnan("mag"))
    mags = {}
    for r in live.collect():
        mags.setdefault(r.state, []).append(r.mag)
    assert set(got) == set(mags)
    for state, values in mags.items():
        values.sort()
        n = len(values)
        assert got[state].events == n
        for q, v in ((0.5, got[state].mag_p50), (0.9, got[state].mag_p90)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks, (state, q, v)
            best = min(abs(rank - q * n) for rank in ranks)
            # Ranks are whole numbers, so for small n the nearest rank can sit
            # up to one step from q * n; from n = 100 on the bound is 1%.
            assert best <= max(0.01 * n, 1)


def test_request_profile_helpers_agree(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, data_dir, "lookup_requests")
    a = sorted(R.normalize_requests(raw, "text").collect())
    b = sorted(requests.normalize_requests_text(spark, data_dir).collect())
    assert a == b
