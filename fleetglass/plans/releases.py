"""Differentially private releases, each sampled once, stored without true counts and reused."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, when

from fleetglass.functions.dates import add_months, as_date
from fleetglass.operators import privacy
from fleetglass.operators.columns import drop_incomplete
from fleetglass.operators.counting import count_and_last_seen, fill_missing_counts
from fleetglass.operators.privacy import NOISY_COUNT_COL, Budget
from fleetglass.operators.ranking import latest_n_per_key
from fleetglass.plans.accounts import count_flagged
from fleetglass.plans.census import PERSON_ID_COL
from fleetglass.plans.networks import device_subnet_events
from fleetglass.plans.telemetry import MONTHS
from fleetglass.schemas import DEVICE_FLAGS
from fleetglass.session import create_small_dataframe
from fleetglass.sources.releases import ReleaseStore


def release_census(
    people: DataFrame,
    output_path: str,
    keys: Sequence[str] = ("area", "sex", "married"),
    budget: Budget = Budget(),
    seed: int | None = None,
) -> DataFrame:
    """Publish noisy person counts per group, excluding incomplete census rows."""
    counts = privacy.dp_release(
        drop_incomplete(people), keys, PERSON_ID_COL, budget, seed
    )
    store = ReleaseStore(people.sparkSession, output_path)
    return store.publish_once(counts, budget.epsilon, budget.delta)


def release_income(
    people: DataFrame,
    output_path: str,
    groups: Mapping[str, Sequence],
    bounds: tuple[int, int],
    epsilon: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Publish noisy person counts and total and mean income for every combination of ``groups``.

    ``groups`` lists each grouping column's public values, so the output does not leak which groups
    exist. Each person contributes only their highest-income complete row, with income clamped to
    ``bounds``. Counts and sums each spend half of ``epsilon``; the mean is derived from them.
    """
    keys, (low, high) = list(groups), bounds
    if low > high:
        raise ValueError(f"the bounds must be in ascending order, got {bounds}")

    def clamp(value: Column) -> Column:
        return least(greatest(value, lit(low)), lit(high))

    def add_measure_noise(df: DataFrame, measure: str, sensitivity: int) -> DataFrame:
        labeled = df.withColumnRenamed(measure, "cnt").withColumn(
            "measure", lit(measure)
        )
        noisy = privacy.add_noise(
            labeled, [*keys, "measure"], epsilon / 2, sensitivity, seed
        )
        return (
            privacy.round_counts(noisy)
            .drop("cnt", "measure")
            .withColumnRenamed(NOISY_COUNT_COL, measure)
        )

    valid_rows = drop_incomplete(people)
    for column, values in groups.items():
        valid_rows = valid_rows.filter(col(column).isin(list(values)))
    deduplicated = (
        valid_rows.groupBy(PERSON_ID_COL)
        .agg(F.max(struct("income", *keys)).alias("row"))
        .select("row.*")
    )
    true_totals = deduplicated.groupBy(*keys).agg(
        count("*").alias("persons"), F.sum(clamp(col("income"))).alias("total")
    )
    combinations = dict.fromkeys(product(*groups.values()))
    public_groups = create_small_dataframe(
        people.sparkSession, combinations, people.select(*keys).schema
    )
    totals = add_measure_noise(
        public_groups.join(true_totals, keys, "left").fillna(0), "persons", 1
    )
    totals = add_measure_noise(totals, "total", max(abs(low), abs(high))).toDF(
        *keys, NOISY_COUNT_COL, "priv_sum"
    )
    mean = when(
        col(NOISY_COUNT_COL) >= 1, clamp(col("priv_sum") / col(NOISY_COUNT_COL))
    )
    store = ReleaseStore(people.sparkSession, output_path)
    return store.publish_once(totals.withColumn("priv_mean", mean), epsilon)


def release_subnets(
    activity: DataFrame,
    output_path: str,
    budget: Budget = Budget(epsilon=3.0, max_groups=3),
    seed: int | None = None,
) -> DataFrame:
    """Publish noisy device counts per subnet, counting each device only in its latest subnets."""
    keys = ["device_id", "ip_anchor"]
    device_subnets = count_and_last_seen(
        device_subnet_events(activity), keys, "client_time"
    )
    latest_subnets = latest_n_per_key(
        device_subnets, ["device_id"], "client_time", ["ip_anchor"], budget.max_groups
    )
    counts = privacy.release_bounded(
        latest_subnets, ["ip_anchor"], "device_id", budget, seed
    )
    counts = counts.withColumnRenamed(NOISY_COUNT_COL, "priv_devices")
    store = ReleaseStore(activity.sparkSession, output_path)
    return store.publish_once(counts, budget.epsilon, budget.delta)


def release_monthly_usage(
    monthly_extract: DataFrame,
    output_path: str,
    end_date: date | str,
    months: int = MONTHS,
    epsilon: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Publish noisy device counts per flag for the ``months`` months before ``end_date``.

    Each month spends ``epsilon`` once; months already in the ledger are returned as stored. Every
    month and flag is included regardless of the data, so no suppression is needed.
    """
    privacy.require_positive("epsilon", epsilon)
    spark = monthly_extract.sparkSession
    requested_months = [
        f"{add_months(as_date(end_date), -offset):%Y-%m}"
        for offset in range(months, 0, -1)
    ]
    store = ReleaseStore(spark, output_path)
    if pending := sorted(set(requested_months) - store.periods()):
        observed = count_flagged(
            monthly_extract.filter(col("month").isin(pending)), "month"
        )
        zero_filled = fill_missing_counts(observed, "month", pending)
        counts = zero_filled.unpivot("month", list(DEVICE_FLAGS), "flag_name", "cnt")
        noisy = privacy.add_noise(
            counts, ["month", "flag_name"], epsilon, len(DEVICE_FLAGS), seed
        )
        release = (
            privacy.round_counts(noisy)
            .drop("cnt")
            .withColumnRenamed(NOISY_COUNT_COL, "priv_devices")
        )
        store.publish(release, pending, epsilon)
    return store.read().filter(col("month").isin(requested_months))
