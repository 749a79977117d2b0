"""Ingest census data and compare exact counts with differentially private counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from fleetglass.operators import privacy
from fleetglass.operators.columns import drop_incomplete
from fleetglass.operators.counting import cell_counts
from fleetglass.operators.privacy import Comparison
from fleetglass.schemas import CELL_KEYS, CENSUS_PEOPLE
from fleetglass.sources import csv_files
from fleetglass.sources.releases import ReleaseStore
from fleetglass.sources.tags import AUDIT_ONLY, CENSUS_DATA

PERSON_ID_COL = "person_id"


def ingest_census(
    spark: SparkSession,
    csv_path: str,
    output: str,
    schema: StructType | None = CENSUS_PEOPLE,
    quarantine_path: str | None = None,
) -> csv_files.Ingested:
    """Ingest census CSV files into a typed table, quarantining malformed records.

    With ``schema=None``, columns are inferred from the header, and the unnamed first column is the
    person ID.
    """
    csv_source = csv_files.CsvDelivery(spark, csv_path)
    return csv_source.ingest(
        schema or csv_source.infer_schema(PERSON_ID_COL),
        output,
        quarantine_path,
        CENSUS_DATA,
    )


def private_count_report(
    people: DataFrame,
    keys: Sequence[str] = CELL_KEYS,
    epsilon: float = 1.0,
    seed: int | None = None,
) -> DataFrame:
    """Compute exact and noisy counts of complete rows per cell. For audits only, not for release.

    Both counts come from the same aggregation, so any difference between them is noise.
    """
    counts = cell_counts(drop_incomplete(people), keys)
    return privacy.round_counts(privacy.add_noise(counts, keys, epsilon, seed=seed))


def run_private_count_report(
    spark: SparkSession,
    csv_path: str,
    output: str,
    epsilon: float = 1.0,
    seed: int | None = None,
    schema: StructType = CENSUS_PEOPLE,
    keys: Sequence[str] = CELL_KEYS,
) -> DataFrame:
    """Write the count report for census CSV files as an audit table, or return the existing one."""
    people = csv_files.CsvDelivery(spark, csv_path).rows(schema)
    report = private_count_report(people, keys, epsilon, seed)
    return ReleaseStore(spark, output, AUDIT_ONLY).publish_once(report, epsilon)


def compare_private_counts(report: DataFrame) -> DataFrame:
    """Compare exact and noisy totals overall, by marital status, by sex and flags, and for
    single-person cells.
    """
    comparisons = {
        "total": Comparison(),
        "married": Comparison(by=["married"]),
        "sex_flags": Comparison(by=["sex", "flag_a", "flag_b", "flag_c"]),
        "singletons": Comparison(where=col("cnt") == 1),
    }
    return privacy.dp_compare(report, comparisons)
