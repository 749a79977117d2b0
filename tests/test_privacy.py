"""Tests that private counts have the expected groups and noise, and that noise is sampled once.

The jobs sample fresh noise on each run, so tolerances are wide to make random failures very rare.
"""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import lit

from fleetglass.functions.randomness import generate_key
from fleetglass.operators import privacy
from fleetglass.operators.privacy import Budget
from fleetglass.plans import census, releases
from fleetglass.queries import census_sql
from fleetglass.queries import privacy as queries
from fleetglass.queries.example import monthly_extract
from fleetglass.queries.example_sql import CELL, FLAGS, MONTHLY_EXTRACT, SUBNET_EVENTS
from fleetglass.queries.streams import stream_private_counts
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.releases import ReleaseStore
from fleetglass.sources.stored_table import find_tables
from fleetglass.sources.tags import AUDIT_ONLY, PRIVATE_RELEASE
from tests.support import assert_same_rows, get_physical_plan, rows_of, run_sql

# Mean absolute value of Laplace noise with scale 1, after rounding to an integer.
EXPECTED_MEAN_ABS_ERROR = 0.96


def get_counts_by_key(table):
    rows = rows_of(table)
    counts = {row[:-1]: row[-1] for row in rows}
    assert len(counts) == len(rows)
    return counts


def assert_unit_noise(errors):
    if n := len(errors):
        assert max(map(abs, errors)) <= 25
        assert abs(fmean(errors)) <= 9 / math.sqrt(n) + 20 / n
        assert (
            abs(fmean(map(abs, errors)) - EXPECTED_MEAN_ABS_ERROR)
            <= 7 / math.sqrt(n) + 20 / n
        )


def assert_all_groups_noisy(noisy, exact):
    assert noisy.keys() == exact.keys()
    assert_unit_noise([noisy[key] - exact[key] for key in exact])


def assert_censored(noisy, exact, threshold):
    def release_probability(count):
        tail = math.exp(-abs(threshold - count)) / 2
        return tail if count < threshold else 1 - tail

    expected = sum(map(release_probability, exact.values()))
    assert abs(len(noisy) - expected) <= 5 + 6 * math.sqrt(expected)
    assert all(
        n >= round(threshold) and abs(n - exact[key]) <= 25 for key, n in noisy.items()
    )
    assert_unit_noise(
        [noisy[key] - count for key, count in exact.items() if count > threshold + 25]
    )


@pytest.fixture
def counts(spark):
    return spark.range(20000).withColumn("cnt", lit(100))


def test_noise_follows_laplace_distribution(counts):
    noisy_df = privacy.add_noise(counts, ["id"], epsilon=0.5, sensitivity=3, seed=1)
    samples = sorted((row.priv_cnt - 100) / 6 for row in noisy_df.collect())
    cdf_values = (math.exp(x) / 2 if x < 0 else 1 - math.exp(-x) / 2 for x in samples)
    assert (
        max(abs(cdf - rank / len(samples)) for rank, cdf in enumerate(cdf_values))
        < 0.015
    )


def test_noise_differs_across_releases_but_is_stable_on_recomputation(counts):
    def with_noise(df, seed):
        return privacy.add_noise(df, ["id"], seed=seed)

    release_df = with_noise(counts, None)
    assert (
        rows_of(release_df) == rows_of(release_df) != rows_of(with_noise(counts, None))
    )
    seeded = rows_of(with_noise(counts, 1))
    assert (
        rows_of(with_noise(counts.repartition(3), 1))
        == seeded
        != rows_of(with_noise(counts, 2))
    )


def test_similar_group_keys_get_different_noise(spark):
    keys = [(None, "1"), ("1", None), ("", "1"), ("1", ""), ("null", "1"), (None, None)]
    groups_df = spark.createDataFrame(keys, "a string, b string").withColumn(
        "cnt", lit(0)
    )
    assert len(
        {row.priv_cnt for row in privacy.add_noise(groups_df, ["a", "b"]).collect()}
    ) == len(keys)


def test_query_plan_does_not_leak_secret_key(counts):
    noisy_df = privacy.add_noise(counts, ["id"], seed=1)
    noisy_df.collect()
    assert (
        generate_key("noise", 1)
        not in get_physical_plan(noisy_df) + noisy_df._jdf.queryExecution().toString()
    )


@pytest.mark.parametrize(
    "wrong",
    [
        {"epsilon": 0},
        {"epsilon": math.nan},
        {"epsilon": math.inf},
        {"delta": 1},
        {"max_groups": 0},
    ],
)
def test_privacy_budget_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Budget(**wrong)


def test_privacy_budget_thresholds():
    assert Budget().threshold == pytest.approx(11.82, abs=0.005)
    assert Budget(epsilon=3, max_groups=3).threshold == pytest.approx(12.92, abs=0.005)


def test_noisy_cell_counts(spark, data_dir):
    exact = get_counts_by_key(run_sql(data_dir, census_sql.PERSON_IDS_PER_CELL))
    assert_all_groups_noisy(get_counts_by_key(queries.dp_count(spark, data_dir)), exact)
    assert_censored(
        get_counts_by_key(queries.dp_censor_groups(spark, data_dir)), exact, 11.82
    )
    exact_lookup = {
        key: count for key, count in exact.items() if key == (1, 84, 5, 1, 0, 0, 1)
    }
    assert_all_groups_noisy(
        get_counts_by_key(queries.dp_lookup(spark, data_dir)), exact_lookup
    )


def test_negative_noisy_counts_are_clamped_to_zero(spark, data_dir):
    exact = get_counts_by_key(run_sql(data_dir, census_sql.PERSON_IDS_PER_CELL))
    clamped = get_counts_by_key(queries.dp_clamp_counts(spark, data_dir))
    assert clamped.keys() == exact.keys()
    assert all(count >= 0 for count in clamped.values())
    if singletons := [clamped[key] for key in exact if exact[key] == 1]:
        for fraction in (
            fmean(n == 0 for n in singletons),
            fmean(n > 1 for n in singletons),
        ):
            assert abs(fraction - 0.303) <= 3 / math.sqrt(len(singletons))


@pytest.mark.parametrize(
    ("query", "people"),
    [
        (queries.join_exact_private, "FROM census_people"),
        (queries.private_count_report, census_sql.WELL_FORMED_CENSUS_LINES),
    ],
    ids=["joined", "report"],
)
def test_output_includes_exact_and_noisy_counts(spark, data_dir, query, people):
    sql = f"SELECT {CELL}, count(*) FROM ({people}) WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL"
    rows = rows_of(query(spark, data_dir))
    assert_same_rows([row[:-1] for row in rows], run_sql(data_dir, sql))
    assert_unit_noise([row[-1] - row[-2] for row in rows])


def test_contributions_are_sampled_uniformly(spark, data_dir):
    event_counts_sql = """
    SELECT device_id, app_name, count(*) FROM device_activity
    WHERE device_id NOTNULL GROUP BY ALL"""
    apps_by_device = defaultdict(Counter)
    sampled = defaultdict(list)
    for device, app, event_count in rows_of(run_sql(data_dir, event_counts_sql)):
        apps_by_device[device][app] = event_count
    for device, app in rows_of(queries.dp_bound_contributions(spark, data_dir)):
        sampled[device].append(app)
    assert sampled.keys() == apps_by_device.keys()
    for device, apps in apps_by_device.items():
        assert (
            len(sampled[device])
            == len(apps.keys() & sampled[device])
            == min(3, len(apps))
        )
    over_limit = {
        device: apps for device, apps in apps_by_device.items() if len(apps) > 3
    }
    expected = sum(3 / len(apps) for apps in over_limit.values())
    for select_app in (
        lambda apps: next(iter(apps)),
        lambda apps: apps.most_common(1)[0][0],
    ):
        actual = sum(
            select_app(apps) in sampled[device] for device, apps in over_limit.items()
        )
        assert abs(actual - expected) <= 3 * math.sqrt(len(over_limit))


def test_comparisons_reuse_same_noise(spark, data_dir):
    expected_sql = f"""
    WITH cells AS ({census_sql.CELL_COUNTS}), views AS (
        SELECT 'total' AS comparison, cnt FROM cells
        UNION ALL BY NAME SELECT 'married' AS comparison, married, cnt FROM cells
        UNION ALL BY NAME
            SELECT 'sex_flags' AS comparison, sex, flag_a, flag_b, flag_c, cnt FROM cells
        UNION ALL BY NAME SELECT 'singletons' AS comparison, cnt FROM cells WHERE cnt = 1)
    SELECT * EXCLUDE (cnt), count(*), sum(cnt)::BIGINT FROM views GROUP BY ALL"""
    rows = queries.dp_compare(spark, data_dir).collect()
    assert_same_rows([row[:-2] for row in rows], run_sql(data_dir, expected_sql))
    totals = Counter()
    for row in rows:
        totals[row.comparison] += row.priv_cnt
        assert abs(row.priv_cnt - row.cnt) <= 25 + 9 * math.sqrt(row.cells)
        assert (
            abs(row.mean_abs_error - EXPECTED_MEAN_ABS_ERROR)
            <= 7 / math.sqrt(row.cells) + 20 / row.cells
        )
    assert totals["total"] == totals["married"] == totals["sex_flags"]


def test_error_decreases_as_epsilon_increases(spark, data_dir):
    sizes = list(get_counts_by_key(run_sql(data_dir, census_sql.CELL_COUNTS)).values())
    rows = rows_of(queries.dp_epsilon_sweep(spark, data_dir))
    assert [row[0] for row in rows] == ([0.1, 0.5, 1.0, 2.0, 5.0] if sizes else [])
    assert len({round(epsilon * error, 9) for epsilon, _, error, _ in rows}) == len(
        rows
    )
    for epsilon, num_cells, abs_error, rel_error in rows:
        tolerance = 7 / math.sqrt(num_cells) + 20 / num_cells
        assert num_cells == len(sizes)
        assert abs(epsilon * abs_error - 1) <= tolerance
        assert abs(epsilon * rel_error - fmean(1 / size for size in sizes)) <= tolerance


def test_census_release_counts_each_person_once(spark, data_dir):
    bounds_sql = f"""
    SELECT area, sex, married, [count(*) FILTER (homes = 1), count(*)]
    FROM (SELECT *, count(*) OVER (PARTITION BY person_id) AS homes
          FROM (SELECT DISTINCT area, sex, married, person_id FROM ({census_sql.COMPLETE_ROWS})))
    GROUP BY ALL"""
    bounds = get_counts_by_key(run_sql(data_dir, bounds_sql))
    noisy = get_counts_by_key(queries.dp_census_release(spark, data_dir))
    assert all(
        max(12, bounds[key][0] - 25) <= count <= bounds[key][1] + 25
        for key, count in noisy.items()
    )
    assert all(
        key in noisy for key, (lower_bound, _) in bounds.items() if lower_bound >= 37
    )


def test_subnet_release_counts_each_device_in_its_latest_subnets(spark, data_dir):
    exact_sql = f"""
    SELECT ip_anchor, count(*) FROM (
        SELECT ip_anchor FROM {SUBNET_EVENTS} WHERE device_id NOTNULL GROUP BY device_id, ip_anchor
        QUALIFY row_number() OVER (
            PARTITION BY device_id ORDER BY max(client_time) DESC NULLS LAST, ip_anchor) <= 3)
    GROUP BY ALL"""
    noisy = get_counts_by_key(queries.dp_subnet_release(spark, data_dir))
    assert_censored(noisy, get_counts_by_key(run_sql(data_dir, exact_sql)), 12.92)


def test_monthly_release_includes_every_month_and_flag(spark, data_dir, tmp_path):
    exact_sql = f"""
    SELECT month, name, count(DISTINCT device_id)
    FROM (UNPIVOT {MONTHLY_EXTRACT} ON {FLAGS}) WHERE value GROUP BY ALL"""
    exact = get_counts_by_key(run_sql(data_dir, exact_sql))
    noisy = get_counts_by_key(queries.dp_monthly_usage_release(spark, data_dir))
    assert len(noisy) == 42
    assert (
        2.5
        <= fmean(abs(count - exact.get(key, 0)) for key, count in noisy.items())
        <= 15
    )
    extract = monthly_extract(spark, data_dir)
    low_noise = releases.release_monthly_usage(
        extract, str(tmp_path), "2020-03-01", epsilon=1e9
    )
    assert get_counts_by_key(low_noise) == {**dict.fromkeys(noisy, 0), **exact}


def test_stream_publishes_count_for_every_day(spark, data_dir):
    exact_sql = """
    SELECT day, count(DISTINCT device_id)
    FROM (SELECT DATE '2020-01-25' + unnest(range(99))::INT AS day)
    LEFT JOIN device_activity ON event_date = day AND received_at < day + INTERVAL 72 HOUR
    GROUP BY ALL"""
    noisy = get_counts_by_key(stream_private_counts(spark, data_dir))
    assert_all_groups_noisy(noisy, get_counts_by_key(run_sql(data_dir, exact_sql)))


def test_privacy_budget_is_spent_once_per_month(spark, data_dirs, tmp_path):
    extract = monthly_extract(spark, data_dirs["sample"])
    path = str(tmp_path)
    first = get_counts_by_key(
        releases.release_monthly_usage(extract, path, "2020-02-01", months=5)
    )
    second = get_counts_by_key(
        releases.release_monthly_usage(extract, path, "2020-03-01")
    )
    assert first.items() < second.items()
    assert (
        get_counts_by_key(releases.release_monthly_usage(extract, path, "2020-03-01"))
        == second
    )
    ledger = ReleaseStore(spark, path).ledger()
    assert rows_of(ledger.select("period", "epsilon")) == sorted(
        {(month, 1.0) for month, _ in second}
    )
    with pytest.raises(ValueError, match="already been spent"):
        ReleaseStore(spark, path).publish(extract, ["2020-02"], 1.0)


def test_stored_reports_and_releases_are_tagged_and_idempotent(
    spark, data_dirs, tmp_path
):
    lines_path = table_path(data_dirs["sample"], "census_lines")
    people_df = load_table(spark, data_dirs["sample"], "census_people")
    for job in (
        lambda: census.run_private_count_report(
            spark, lines_path, f"{tmp_path}/report"
        ),
        lambda: releases.release_census(people_df, f"{tmp_path}/release"),
    ):
        assert rows_of(job()) == rows_of(job())
    stored = {
        name.split("/")[0]: table
        for name, table in find_tables(spark, str(tmp_path)).items()
    }
    assert (stored["report"].tag, stored["release"].tag) == (
        AUDIT_ONLY,
        PRIVATE_RELEASE,
    )
    assert stored["release"].schema.names == ["area", "sex", "married", "priv_cnt"]
    with pytest.raises(ValueError, match="another release"):
        releases.release_census(people_df, f"{tmp_path}/release", keys=["sex"])
    with pytest.raises(ValueError, match="epsilon"):
        census.run_private_count_report(
            spark, lines_path, f"{tmp_path}/other", epsilon=-1
        )


def test_income_release_includes_every_group_with_expected_noise_scale(spark, data_dir):
    max_income_rows_sql = """
    SELECT DISTINCT ON (person_id) * FROM census_people
    WHERE COLUMNS(*) NOTNULL AND educ BETWEEN 1 AND 16 AND sex IN (0, 1) AND married IN (0, 1)
    ORDER BY income DESC, educ DESC, sex DESC, married DESC"""
    totals_sql = f"""
    SELECT educ, sex, married, count(*), sum(least(greatest(income, 0), 200000))::BIGINT
    FROM ({max_income_rows_sql}) GROUP BY ALL"""
    exact = {row[:3]: row[3:] for row in rows_of(run_sql(data_dir, totals_sql))}
    released = rows_of(queries.dp_income_release(spark, data_dir))
    assert len({row[:3] for row in released}) == len(released) == 64
    for index, scale in enumerate((2, 400_000)):
        errors = [
            abs(row[3 + index] - exact.get(row[:3], (0, 0))[index]) / scale
            for row in released
        ]
        assert max(errors) < 25 and 0.4 < fmean(errors) < 1.9
    for *_, num_people, total, mean in released:
        assert mean == (
            min(max(total / num_people, 0), 200_000) if num_people >= 1 else None
        )
