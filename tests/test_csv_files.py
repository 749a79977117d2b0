"""Tests for ingesting CSV files from disk. All records and malformed lines are synthetic."""

from datetime import date

import pytest

from fleetglass.plans import census, training
from fleetglass.schemas import BIGINT, DOUBLE, INT, STRING, columns
from fleetglass.sources import csv_files
from fleetglass.sources.mixed_csv import ingest_mixed_csv
from fleetglass.sources.tags import CENSUS_DATA, get_tag
from tests.support import rows_of

SCHEMA = columns(person_id=BIGINT, age=INT, income=INT)
MALFORMED_LINES = [
    "",
    "4,40",
    "5,40,1,7",
    "6;40;1",
    "7, 40,1",
    '8,40,"1,200"',
    "9,?,1",
    "10,41.5,1",
    "11,40,3000000000",
]


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "\n".join(
            [",age,income", "1,30,100", *MALFORMED_LINES, ",age,income", "1,30,100"]
        )
    )
    (input_dir / "b.csv").write_bytes(
        b'\xef\xbb\xbf"","age","income"\r\n"2",,-5\r\n3,+7,""\r\n'
    )
    return str(input_dir)


def test_malformed_lines_are_quarantined_with_file_name(spark, delivery, tmp_path):
    result = census.ingest_census(spark, delivery, f"{tmp_path}/people", SCHEMA)
    assert rows_of(result.table) == [
        (1, 30, 100),
        (1, 30, 100),
        (2, None, -5),
        (3, 7, None),
    ]
    assert rows_of(result.quarantine) == sorted(
        ("a.csv", line) for line in MALFORMED_LINES
    )
    assert (result.rows, result.malformed_lines) == (4, len(MALFORMED_LINES))
    assert get_tag(spark.read.parquet(f"{tmp_path}/people").schema) == CENSUS_DATA
    assert (
        get_tag(spark.read.parquet(f"{tmp_path}/people_quarantine").schema).expiry_days
        == 7
    )


def test_schema_inference_widens_numeric_types(spark, delivery, tmp_path):
    result = census.ingest_census(spark, delivery, f"{tmp_path}/people", schema=None)
    assert result.table.dtypes == [
        ("person_id", "int"),
        ("age", "double"),
        ("income", "bigint"),
    ]
    assert (result.rows, result.malformed_lines) == (6, len(MALFORMED_LINES) - 2)


def test_wide_csv_overwrites_previous_output(spark, delivery, tmp_path):
    names = [f"c{i}" for i in range(300)]
    (tmp_path / "wide.csv").write_text(
        ",".join(names) + "\n" + ",".join(map(str, range(300)))
    )
    training.preprocess_csv(spark, delivery, f"{tmp_path}/out")
    training.preprocess_csv(spark, f"{tmp_path}/wide.csv", f"{tmp_path}/out")
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert (output_df.schema, rows_of(output_df)) == (
        columns(**dict.fromkeys(names, DOUBLE)),
        [tuple(range(300))],
    )
    assert spark.read.parquet(f"{tmp_path}/out_quarantine").isEmpty()


def test_input_columns_do_not_collide_with_internal_columns(spark, tmp_path):
    (tmp_path / "in.csv").write_text("line,file_name\n1,2\nx\n")
    result = training.preprocess_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/out")
    assert (rows_of(result.table), rows_of(result.quarantine)) == (
        [(1, 2)],
        [("in.csv", "x")],
    )


def test_scan_csv_infers_mixed_column_types(spark, tmp_path):
    (tmp_path / "clean.csv").write_text(',town,share\n1,"Ash, Upper",0.5\n')
    df = csv_files.scan_csv(spark, f"{tmp_path}/clean.csv", unnamed="id")
    assert df.schema == columns(id=INT, town=STRING, share=DOUBLE)
    assert rows_of(df) == [(1, "Ash, Upper", 0.5)]


@pytest.mark.parametrize("text", ["", "a,,b\n", "a,A\n"])
def test_invalid_headers_are_rejected(spark, tmp_path, text):
    (tmp_path / "in.csv").write_text(text)
    with pytest.raises(ValueError, match="header"):
        csv_files.CsvDelivery(spark, f"{tmp_path}/in.csv").column_names()


def test_loads_2000_columns_with_quotes_nulls_and_exponents(spark, tmp_path):
    header = ",".join(f"c{n}" for n in range(2000))
    line = ",".join(["1.5e3", '"-.5"', "", '""'] * 500)
    (tmp_path / "wide.csv").write_text("\n".join([header, line, line + "x"]))
    result = training.preprocess_csv(spark, f"{tmp_path}/wide.csv", f"{tmp_path}/out")
    assert (rows_of(result.table), result.malformed_lines) == (
        [(1500, -0.5, None, None) * 500],
        1,
    )


@pytest.mark.parametrize("landed", [False, True])
def test_columns_are_matched_by_each_files_header(spark, tmp_path, landed):
    def load(name, **texts):
        path = tmp_path / name
        if landed:
            path = path.with_suffix(".parquet")
            lines = [
                (k, n, line)
                for k in texts
                for n, line in enumerate(texts[k].split(), 1)
            ]
            spark.createDataFrame(
                lines, ["file_name", "line_no", "line"]
            ).write.parquet(str(path))
        else:
            path.mkdir()
            for stem, text in texts.items():
                (path / f"{stem} [1].csv").write_text(text)
        schema = columns(x=DOUBLE, target=DOUBLE)
        return training.preprocess_csv(spark, str(path), f"{tmp_path}/out", schema)

    result = load(
        "mixed", a="x,target\n1,100", b="Target,x\n300,3\n?", headless="4,400"
    )
    assert (rows_of(result.table), result.malformed_lines) == (
        [(1, 100), (3, 300), (4, 400)],
        1,
    )
    with pytest.raises(ValueError, match="does not name"):
        load("foreign", a="x,target\n1,100", b="x,price\n2,200")


def test_boolean_date_and_string_types_are_inferred(spark, tmp_path):
    lines = [",married,born,town", '1,True,1990-02-28,"Ash, ""Upper"""', "2,FALSE,,Elm"]
    (tmp_path / "in.csv").write_text(
        "\n".join([*lines, "3,maybe,,Oak", "4,true,1990-02-30,Oak"])
    )
    result = census.ingest_census(
        spark, f"{tmp_path}/in.csv", f"{tmp_path}/out", schema=None
    )
    assert [dtype for _, dtype in result.table.dtypes] == [
        "int",
        "boolean",
        "date",
        "string",
    ]
    assert rows_of(result.table) == [
        (1, True, date(1990, 2, 28), 'Ash, "Upper"'),
        (2, False, None, "Elm"),
    ]
    assert result.malformed_lines == 2


def test_ingests_multiline_records_with_inferred_schema(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text('n,code,note\n1,007," two\n""lines"""\n2,8\n')
    (tmp_path / "in/b.csv").write_text("note,code,n\nnull,9,2.5\n,,\n")
    result = ingest_mixed_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert rows_of(result.table) == [
        (None,) * 3,
        (1.0, "007", ' two\n"lines"'),
        (2.5, "9", "null"),
    ]
    assert [(name, line.strip()) for name, line in rows_of(result.quarantine)] == [
        ("a.csv", "2,8")
    ]
    (tmp_path / "in/c.csv").write_text("n,code,other\n")
    with pytest.raises(ValueError, match="does not name"):
        ingest_mixed_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out")
