"""Tests that sketch estimates match exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.sql.functions import col, hll_sketch_estimate, when

from fleetglass.operators import sketches
from fleetglass.plans import networks
from fleetglass.queries import devices, quality
from fleetglass.queries.example_sql import SUBNET_EVENTS
from fleetglass.sources.readers import load_table
from tests.support import rows_of, run_sql


def assert_near_percentile(value, ordered, percentile):
    min_rank = bisect_left(ordered, value) + 1
    max_rank = bisect_right(ordered, value)
    tolerance = 1 + 0.001 * len(ordered)
    assert min_rank <= max_rank
    assert (
        min_rank - tolerance <= percentile * len(ordered) / 100 <= max_rank + tolerance
    )


def assert_distinct_counts(estimated, exact):
    for actual, expected in zip(rows_of(estimated), rows_of(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.04, abs=1)


def test_devices_per_subnet(spark, data_dir):
    sql = f"SELECT ip_anchor, count(*), count(DISTINCT device_id) FROM {SUBNET_EVENTS} GROUP BY 1"
    assert_distinct_counts(
        devices.approx_devices_per_subnet(spark, data_dir), run_sql(data_dir, sql)
    )


def test_trailing_window_device_and_ip_counts(spark, data_dir):
    sql = """
    SELECT day, count(event_date), count(DISTINCT device_id), count(DISTINCT client_ip)
    FROM (SELECT DATE '2020-02-01' + unnest(range(93))::INT AS day)
    LEFT JOIN device_activity ON event_date BETWEEN day - 31 AND day - 1 AND view_version = 6
    GROUP BY ALL"""
    estimated = devices.approx_trailing_active_devices(spark, data_dir)
    assert_distinct_counts(estimated, run_sql(data_dir, sql))


def test_latest_daily_summary_supersedes_previous(spark, data_dirs, tmp_path):
    events_df = load_table(spark, data_dirs["sample"], "device_activity").filter(
        "event_date = '2020-02-29'"
    )
    networks.store_daily_summaries(
        events_df.filter("received_at < '2020-02-29 12:00'"), str(tmp_path)
    )
    networks.store_daily_summaries(events_df, str(tmp_path))
    windows_df = networks.trailing_active_devices(
        spark, str(tmp_path), date(2020, 3, 1), date(2020, 3, 1)
    )
    assert windows_df.first().cnt == events_df.filter("view_version = 6").count()


def test_distinct_sketch_counts_empty_string_and_ignores_null(spark):
    df = spark.createDataFrame([("",), (None,), ("a",), ("a",)], "value string")
    assert (
        df.agg(hll_sketch_estimate(sketches.distinct_sketch("value"))).first()[0] == 2
    )


def test_score_percentiles(spark, data_dir):
    scores_sql = (
        "FROM device_map JOIN device_scores USING (device_id) WHERE isfinite(score)"
    )
    scores = sorted(run_sql(data_dir, scores_sql)["score"].to_pylist())
    rows = rows_of(devices.approx_score_percentiles(spark, data_dir))
    assert [(pct, n) for pct, _, n in rows] == [
        (pct, len(scores)) for pct in range(1, 100) if scores
    ]
    assert [row[1] for row in rows] == sorted(row[1] for row in rows)
    for pct, score, _ in rows:
        assert_near_percentile(score, scores, pct)


def test_large_weights_are_not_expanded_into_rows(spark):
    weighted_df = spark.range(1, 50001).select(
        col("id").cast("double"), (col("id") * 10**6).alias("w")
    )
    for pct, value, n in sketches.weighted_percentiles(
        weighted_df, "id", "w"
    ).collect():
        assert n == 50000 * 50001 // 2 * 10**6
        assert (value / 50000) ** 2 == pytest.approx(pct / 100, abs=0.001)


def test_arrival_delays(spark, data_dir):
    sql = """
    SELECT event_date, list_sort(list(floor((epoch_us(received_at) - epoch_us(event_date)) / 1e6)))
    FROM device_activity WHERE received_at NOTNULL GROUP BY ALL"""
    estimated = rows_of(quality.approx_arrival_delay(spark, data_dir))
    for row, (day, sorted_delays) in zip(
        estimated, rows_of(run_sql(data_dir, sql)), strict=True
    ):
        assert row[:2] == (day, len(sorted_delays))
        for value, percentile in zip(row[2:], (50, 95, 99), strict=True):
            assert_near_percentile(value, sorted_delays, percentile)


def test_heavy_hitter_keys(spark, data_dir):
    sql = """
    SELECT name, value, count(*) FROM (UNPIVOT device_activity ON device_id, client_ip)
    GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in rows_of(run_sql(data_dir, sql))}
    n = load_table(spark, data_dir, "device_activity").count()
    estimated = {
        row[:2]: row[2] for row in rows_of(quality.approx_heavy_keys(spark, data_dir))
    }
    assert all(key in estimated for key, count in exact.items() if count >= 0.002 * n)
    assert all(exact[key] >= 0.001 * n for key in estimated)
    assert all(
        abs(count - exact[key]) <= 0.0005 * n for key, count in estimated.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    value = when(bucket < 2, "heavy").when((bucket == 2) & (col("id") > 2), "light")
    df = spark.range(0, 600000, 1, 3).select(
        value.otherwise(col("id").cast("string")).alias("v")
    )
    ((_, heavy_hitter, count),) = sketches.find_heavy_hitters(
        df, ["v"], share=0.002
    ).collect()
    assert (heavy_hitter, count) == ("heavy", pytest.approx(1200, abs=300))
