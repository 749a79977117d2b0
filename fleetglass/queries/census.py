"""Census ingestion, exact cell counts and re-identification risk queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetglass.operators import columns, counting, privacy
from fleetglass.plans import census
from fleetglass.plans.census import PERSON_ID_COL
from fleetglass.schemas import CELL_KEYS
from fleetglass.sources import files
from fleetglass.sources.readers import load_table, table_path
from fleetglass.sources.scratch import create_temp_folder

# Quasi-identifiers that an attacker is assumed to know about the target individual.
KNOWN_ATTRIBUTES = {
    "sex": 1,
    "age": 84,
    "educ": 5,
    "flag_a": 1,
    "flag_b": 0,
    "flag_c": 0,
    "married": 1,
}


def ingest_census_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw census files into a typed table, quarantining malformed lines."""
    output = files.join(create_temp_folder(spark, "census"), "people")
    return census.ingest_census(
        spark, table_path(data_dir, "census_lines"), output
    ).table


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the rows that match seven known attributes of one person."""
    return columns.filter_equals(
        load_table(spark, data_dir, "census_people"), KNOWN_ATTRIBUTES
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop census rows with a missing value in any column."""
    return columns.drop_incomplete(load_table(spark, data_dir, "census_people"))


def count_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``census`` temporary view and count the person IDs in each cell."""
    load_table(spark, data_dir, "census_people").createOrReplaceTempView("census")
    return counting.count_subjects(spark.table("census"), CELL_KEYS, PERSON_ID_COL)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete rows in each cell."""
    return counting.cell_counts(drop_incomplete(spark, data_dir), CELL_KEYS)


def singleton_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells with exactly one row, along with that row's person ID."""
    person_id = F.max(PERSON_ID_COL).alias(PERSON_ID_COL)
    counts_df = counting.cell_counts(
        drop_incomplete(spark, data_dir), CELL_KEYS, person_id
    )
    return counting.singleton_cells(counts_df)


def rarest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 smallest cells."""
    return counting.smallest_cells(cell_counts(spark, data_dir), CELL_KEYS, n=20)


def cells_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cells by size in descending order."""
    return counting.rank_cells_by_size(cell_counts(spark, data_dir), CELL_KEYS)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the singleton cells for every combination of quasi-identifiers."""
    return privacy.reidentification_risk(cell_counts(spark, data_dir), CELL_KEYS)
