"""Tests that results are unchanged when tasks fail midway and retry with a different row order."""

import pytest

from fleetglass.operators import privacy, ranking, regression
from fleetglass.operators.skew import lookup_join
from fleetglass.operators.splitting import split_train_test
from fleetglass.sources.scratch import materialize_and_count
from tests.support import assert_same_rows, inject_task_failures

pytestmark = pytest.mark.usefixtures("as_if_large")

JOBS = {
    "salted join": lambda df: lookup_join(df, df.groupBy("key").count(), ["key"]),
    "ranking": lambda df: ranking.number_rows_per_key(df, ["key"], ["id"]),
    "split": lambda df: split_train_test(df, "id", seed=1),
    "release": lambda df: privacy.dp_release(
        df, ["key"], "id", privacy.Budget(), seed=1
    ),
    "fit": lambda df: [regression.fit_linear(df, ["key"], "id").coefficients],
    "counted rows": lambda df: [materialize_and_count(df, "test")[1:]],
}


@pytest.mark.parametrize("name", JOBS)
def test_task_retries_do_not_change_results(spark, name):
    df = spark.range(0, 2000, 1, 2).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id"
    )
    assert_same_rows(JOBS[name](inject_task_failures(df)), JOBS[name](df))
