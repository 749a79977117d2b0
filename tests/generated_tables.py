"""Generate small edge-case tables: nulls, ties, duplicates, hot keys, boundary dates, corrupt text.

All data here, including the malformed IP addresses and CSV lines, is synthetic.
"""

import math
import random
from datetime import date, datetime, time, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fleetglass.schemas import TABLES

EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "D7",
    "d7 ",
    "é",
    "～",
    "\U0001f600",
    "i1",
    "__HIVE_DEFAULT_PARTITION__",
]
EDGE_CASE_ADDRESSES = [
    *(
        None,
        "",
        " ",
        "...",
        "1.2.3",
        "1.2.3.",
        "1.2.3.4.5",
        "2001:db8::1",
        "::ffff:1.2.3.4",
    ),
    *("10.0.1.4:80", "0.0.0.0", "0.0.-1.-2", "-1.300.0.1", "32767.32767.32767.-32768"),
    *(
        "32768.0.0.1",
        "1.2.3.32768",
        " 10.\t0.+1.004\r\n",
        "10.0.1.\x0b4\x0c",
        "10.0.1.4\x00",
    ),
    *(
        "\x1c10.0.1.4",
        "１０.0.1.４",
        "1e1.2.3.4",
        "0x0a.0.1.1_0",
        "+.-.+-1.- 1",
        "1.2.3.4 ",
    ),
    "0" * 40 + "1.2.3." + "9" * 40,
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        ".",
        "-",
        "e5",
        "1e",
        ",5",
        "1,",
        "1,,2.5",
        "1.2,3",
        "0,73",
        ".5",
        "4.",
        "-0",
    ),
    *(
        " -2e3\n",
        "+1.E+2",
        "1d",
        "1f",
        "5%",
        "NaN",
        "Infinity",
        "1e999",
        "1e-999",
        "0x1p3",
        "1_0",
    ),
    *("０.５", "\x001", "9" * 200, "9" * 400),
]
EDGE_CASE_CSV_FIELDS = [
    *(
        "",
        '""',
        '"7"',
        '"7',
        '7"',
        '"1,2"',
        " 7",
        "7 ",
        "+7",
        "-0",
        "007",
        "7.",
        ".5",
        "7.0",
        "1e2",
    ),
    *(
        "1e999",
        "NaN",
        "7d",
        "0x7",
        "７",
        "?",
        "-",
        "2147483648",
        "-2147483648",
        "9" * 19,
        "7\r",
        "7\n",
    ),
]


def _generate_device_id(rng):
    random_value = rng.random()
    if random_value < 0.33:
        return "hot"
    return rng.choice(EDGE_CASE_IDS) if random_value < 0.42 else f"d{rng.randrange(90)}"


def _maybe_null(rng, value, null_probability=0.06):
    return None if rng.random() < null_probability else value


def _add_duplicates(rng, rows):
    return [*rows, *rng.choices(rows, k=len(rows) // 8), *[rows[0]] * (len(rows) // 6)]


def _generate_activity(rng):
    microsecond = timedelta(microseconds=1)
    day = timedelta(days=1)
    rows = []
    for _ in range(3000):
        event_date = date(2020, 1, 20) + day * rng.choice(
            [rng.randrange(110), rng.randrange(38, 50)]
        )
        day_start = datetime.combine(event_date, time())
        delays = [
            day * rng.random(),
            day * rng.uniform(-5, 15),
            day,
            3 * day,
            3 * day - microsecond,
            -microsecond,
        ]
        received_at = day_start + rng.choice(delays)
        event_times = [
            day_start,
            received_at,
            received_at - day,
            received_at + day,
            received_at - day - microsecond,
        ]
        event_times += [
            received_at + day * rng.uniform(-1.2, 1.2),
            datetime(1970, 1, 1),
            datetime(2037, 1, 1),
        ]
        valid_ip = f"10.0.{rng.randrange(12)}.{rng.randrange(15)}"
        ip_address = rng.choice(
            [valid_ip, valid_ip, "100.64.0.1", rng.choice(EDGE_CASE_ADDRESSES)]
        )
        app = rng.choice([None, "", "mail", "maps", "notes", "x" * 3000])
        event_time, received_at = (
            _maybe_null(rng, value) for value in (rng.choice(event_times), received_at)
        )
        rows.append(
            (
                _generate_device_id(rng),
                ip_address,
                event_time,
                app,
                received_at,
                rng.choice([5, 6, 6, 6]),
                event_date,
            )
        )
    # One timestamp in the North American DST gap, and one before a stream's initial watermark.
    for timestamp in (datetime(2020, 3, 8, 2, 30), datetime(1969, 12, 31, 22, 30)):
        rows.append(
            ("d1", "10.0.1.1", timestamp, "mail", timestamp, 6, date(2020, 3, 8))
        )
    return _add_duplicates(rng, rows)


def _generate_snapshots(rng):
    days = [
        "2019-07-31",
        "2019-09-29",
        "2019-09-30",
        "2019-10-31",
        "2019-11-01",
        "2020-01-15",
    ]
    days += [
        "2020-01-31",
        "2020-02-29",
        "2020-02-29",
        "2020-03-01",
        "2020-04-30",
        "2020-05-01",
    ]
    rows = []
    for _ in range(1200):
        account_id = rng.choice(
            [None, 1, 1, -(2**62), rng.randrange(60), rng.randrange(60)]
        )
        labels = [rng.choice([None, "", "Île", "retail "]) for _ in range(5)]
        flags = [_maybe_null(rng, rng.random() < 0.2, 0.3) for _ in range(7)]
        rows.append(
            (
                _generate_device_id(rng),
                account_id,
                *labels,
                *flags,
                date.fromisoformat(rng.choice(days)),
            )
        )
    return _add_duplicates(rng, rows)


def _generate_device_map(rng):
    instance_ids = [None, "", "zero", "d1", *(f"i{i}" for i in range(400))]
    rows = [(_generate_device_id(rng), rng.choice(instance_ids)) for _ in range(400)]
    hot_key_rows = [(f"crowd{i}", "zero") for i in range(120)]
    chain_rows = [
        (f"chain{i + offset}", f"link{i}") for i in range(30) for offset in (0, 1)
    ]
    isolated_rows = [
        ("alone", None),
        ("pair1", "shared"),
        ("pair2", "shared"),
        (None, "shared"),
        ("", "shared"),
    ]
    return _add_duplicates(
        rng, [*rows, *hot_key_rows, *chain_rows, ("chain0", "zero"), *isolated_rows]
    )


def _generate_scores(rng):
    rows = []
    for _ in range(130):
        score = rng.choice(
            [
                *(rng.random() for _ in range(6)),
                0.1,
                None,
                math.nan,
                math.inf,
                -math.inf,
            ]
        )
        flag = _maybe_null(rng, rng.random() < 0.25, 0.2)
        rows.append(
            (
                _generate_device_id(rng),
                score,
                _maybe_null(rng, rng.randrange(100)),
                flag,
            )
        )
    return _add_duplicates(rng, [*rows, (None, 0.5, 50, True), ("", 0.25, 25, True)])


def _generate_enrichment(rng):
    rows = []
    for _ in range(1500):
        day = date(2020, 1, 20) + timedelta(
            days=rng.choice([0, 12, 40, 41, 71, 72, rng.randrange(110)])
        )
        written_at = datetime(2020, 4, 27) + timedelta(
            microseconds=rng.choice([-(10**12), 0, 1, 10**12])
        )
        raw_numbers = [
            rng.choice([rng.choice(EDGE_CASE_NUMBERS), "0.5", None]) for _ in range(2)
        ]
        run_key = rng.choice(["V1", "V1", "V2"]), rng.choice(
            ["Prod", "Prod", "PPE", "test", "Test"]
        )
        rows.append(
            (
                _generate_device_id(rng),
                rng.choice([None, "4.1"]),
                *raw_numbers,
                *run_key,
                day,
                written_at,
            )
        )
    out_of_range_rows = [
        ("d1", "4.1", "1", "1", "V3", "a/b=c %", day, written_at)
        for day in [date(2020, 5, 9)]
    ]
    return _add_duplicates(
        rng,
        [
            *rows,
            *out_of_range_rows,
            (*rows[0][:4], "V0", "Prod", date(2019, 1, 1), written_at),
        ],
    )


def _generate_requests(rng):
    device_ids = [
        None,
        "",
        "hot",
        "unknown",
        "D7",
        *(f"d{rng.randrange(90)}" for _ in range(20)),
    ]
    timestamps = [None, *(datetime(2020, month, 1) for month in (2, 3, 4, 5))]
    return _add_duplicates(
        rng,
        [
            (i, device_id, rng.choice(timestamps))
            for i, device_id in enumerate(device_ids)
        ],
    )


def _generate_tracker(rng):
    column_choices = [
        ["day", "month"],
        ["extract", "consolidate"],
        ["V1", "V1", "V2"],
        ["Prod", "Prod", "prod"],
    ]
    column_choices += [
        [1, 2],
        ["succeeded", "succeeded", "failed", "running"],
        [None, datetime(2020, 5, 5)],
    ]
    days = (date(2020, 2, 27) + timedelta(days=rng.randrange(70)) for _ in range(300))
    rows = [(day, *map(rng.choice, column_choices)) for day in days]
    out_of_order_row = (
        date(2020, 5, 1),
        "month",
        "consolidate",
        "V1",
        "Prod",
        1,
        "succeeded",
        None,
    )
    return _add_duplicates(rng, [*rows, out_of_order_row])


def _generate_person(rng):
    use_defaults = rng.random() < 0.33
    attribute_choices = [
        (0, 1),
        (-1, 30, 84, 999),
        (1, 5, 16),
        (0, 1),
        (0, 1),
        (0, 1),
        (0, 1),
    ]
    attributes = (
        (1, 84, 5, 1, 0, 0, 1) if use_defaults else map(rng.choice, attribute_choices)
    )
    person_id = rng.choice([0, 2**40 + rng.randrange(900), 2**40 + rng.randrange(900)])
    values = (person_id, *attributes, rng.randrange(3), rng.randrange(-10, 1000))
    return tuple(_maybe_null(rng, value, 0.02) for value in values)


def _generate_labelled_example(rng):
    features = [rng.gauss(0, 1) for _ in range(3)] + [
        rng.randrange(2),
        rng.randrange(1950, 2020),
    ]
    features += [
        22 * features[2] + rng.gauss(0, 0.01),
        rng.uniform(1e4, 5e5),
        rng.uniform(0, 0.009),
    ]
    weights = (3, -1, 0, 1, 0.1, 0.2, 1e-5, -400)
    label = sum(weight * value for weight, value in zip(weights, features)) + rng.gauss(
        0, 1
    )
    return [*map(float, features), label]


def _generate_training_rows(rng):
    def maybe_corrupt(value):
        return (
            rng.choice([None, math.nan, math.inf, -math.inf])
            if rng.random() < 0.02
            else value
        )

    return [
        (row_id, *map(maybe_corrupt, _generate_labelled_example(rng)))
        for row_id in range(-300, 300)
    ]


def _generate_csv_lines(rng, header, make_row):
    rows = []
    for i in range(900):
        fields = ["" if value is None else str(value) for value in make_row(rng)]
        if rng.random() < 0.3:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_CSV_FIELDS)
        line = ",".join(fields)
        malformed = [
            header,
            "",
            "," * (len(fields) - 1),
            line + ",7",
            ";".join(fields),
            line * 30,
        ]
        line = (
            header if i < 3 else rng.choice(malformed) if rng.random() < 0.1 else line
        )
        rows.append((f"file{i % 3}.csv", i // 3 + 1, line))
    return rows


def _write_tables(output_dir, tables):
    for name, schema in TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=300)


def write_edge_case_tables(output_dir, seed=1):
    """Write every table as a Parquet file of generated edge-case rows."""
    rng = random.Random(seed)
    census_header = ",".join(["", *TABLES["census_people"].names[1:]])
    training_header = ",".join(TABLES["training_rows"].names[1:])
    tables = {
        "device_activity": _generate_activity(rng),
        "monthly_snapshots": _generate_snapshots(rng),
        "device_map": _generate_device_map(rng),
        "device_scores": _generate_scores(rng),
        "device_enrichment": _generate_enrichment(rng),
        "erasure_requests": _generate_requests(rng),
        "run_tracker": _generate_tracker(rng),
        "census_people": _add_duplicates(
            rng, [_generate_person(rng) for _ in range(1200)]
        ),
        "census_lines": _generate_csv_lines(rng, census_header, _generate_person),
        "training_rows": _generate_training_rows(rng),
        "training_lines": _generate_csv_lines(
            rng, training_header, _generate_labelled_example
        ),
    }
    _write_tables(output_dir, tables)


def write_empty_tables(output_dir):
    """Write every table as a Parquet file with its schema and no rows."""
    _write_tables(output_dir, {})
