"""A small test warehouse in which nearly every value is an edge case. All data is synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

NON_FINITE = [math.nan, math.inf, -math.inf]
UNICODE = ["un\N{KELVIN SIGN}nown", "é", "e\u0301", "😀", "\uffff"]
TEXTS = [None, "", " ", "\t\r\n", "N/A", " null\n", *UNICODE]
CODES = [
    None,
    "",
    "m-1",
    "M-1",
    " M-1 ",
    "M-1\t",
    "straße",
    "STRASSE",
    "STRAßE",
    "null",
    "😀",
]
DISTRICTS = ["north"] * 6 + ["west", "miller's vale", "North", "", None]
NUMBERS = [None, "007", " +1.5E2 ", "-.5", "5.", "1e-3", "9", "10", "100"]
NOT_NUMBERS = [
    "",
    "NaN",
    "7,5",
    "20f",
    "２０",
    "1e999",
    "1\n",
    "\t1",
    ".",
    "1e",
    "0x1p3",
    "1_0",
]
BODIES = [
    None,
    "",
    " \t",
    "null",
    "[]",
    '[{"meter_code": "a"}]',
    "{}",
    ' {"meter_code": "a", "sent_on": "2025-03-01"} ',
    '{"meter_code": "a"} trailing',
    '{"meter_code": "a"}{"meter_code": "b"}',
    '{"meter_code": "a"},{"meter_code": "b"}',
    '{"meter_code": "a"',
    "{'meter_code': 'a'}",
    *[
        json.dumps({"meter_code": value})
        for value in (5, True, ["a"], {"a": 1}, "", "é")
    ],
    *[
        json.dumps({"sent_on": v})
        for v in ("2025-02-30", "2025-3-1", "2025-03-01 ", 20250301, "")
    ],
    *[
        json.dumps({"attempts": v})
        for v in (2**31 - 1, 2**31, -(2**31), 1.5, "1", "", True)
    ],
    *[
        json.dumps({"signal_pct": value})
        for value in (1, 1e30, "1.5", "NaN", "", None, [1])
    ],
]


def write_warehouse(output_dir, reference_dir, rows_by_table):
    """Write each table as Parquet, using the schema of the same-named table in ``reference_dir``."""
    for name, rows in rows_by_table.items():
        schema = pq.ParquetDataset(reference_dir / f"{name}.parquet").schema
        table = pa.Table.from_pylist(rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet", row_group_size=200)
    return output_dir


def generate_edge_case_rows():
    """Generate deterministic edge-case rows, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice
    readings = [_make_reading(rng, reading_id) for reading_id in range(900)]
    readings += [readings[0]] * 40 + rng.sample(readings, 30)
    long_text = "word " * 5000
    documents = [None, None, "", "", "😀", "😀", "é", "e\u0301"]
    documents += [long_text, long_text, long_text + "!"]
    return {
        "meter_readings": readings,
        "supply_accounts": [
            _make_account(rng, i) for i in rng.sample(range(-5, 95), 80)
        ],
        "account_meters": [
            {"account_id": choice([None, 9, 10]), "meter_code": choice(CODES)}
            for _ in range(40)
        ],
        "meter_snapshots": [_make_snapshot(rng) for _ in range(60)],
        "invoice_feed": [_make_invoice_line(rng, i) for i in range(120)],
        "interval_profiles": [_make_profile(rng, i) for i in range(20)],
        "gateway_lines": [
            {
                "line_id": line_id,
                "file_name": choice([None, "", "a.jsonl"]),
                "body": body,
            }
            for line_id, body in enumerate(BODIES * 3)
        ],
        "check_configs": _make_configs(),
        "load_reviews": [
            {
                "review_id": review_id,
                "district": reading["district"],
                "load_date": reading["load_date"],
                "rejected": choice([None, True, False, False]),
            }
            for review_id, reading in enumerate(readings[:150])
        ],
        "documents": [{"doc_id": i, "text": text} for i, text in enumerate(documents)],
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": line} for line in (None, None, 1, 2)
        ],
        "field_visits": [
            {"entry_id": i, "meter_code": choice(CODES), "depot": choice(DISTRICTS)}
            for i in range(9)
        ],
    }


def _make_reading(rng, reading_id):
    choice = rng.choice
    load_date = date(2025, 2, 10) + timedelta(
        days=choice([n for n in range(45) if n not in (20, 21, 40)])
    )
    # Timestamps around 02:00 on the day New York skips that hour for daylight saving time.
    offset = timedelta(minutes=30 * rng.randint(-6, 6), days=choice([0, 0, 1]))
    ingested_at = datetime(2025, 3, 9, 2) + offset
    nearby_dates = [load_date - timedelta(lag) for lag in (-1, 0, 1, 2)]
    return {
        "reading_id": reading_id,
        "account_id": choice([None, -1, 9, 9, 9, 10, 10, 10, rng.randrange(90)]),
        "meter_code": choice(CODES),
        "reading_date": choice([None, date(1970, 1, 1), *nearby_dates]),
        "district": (
            choice(DISTRICTS)
            if load_date.month == 3
            else choice([*DISTRICTS, "silent"])
        ),
        "channel": choice([None, "radio", "Radio"]),
        "firmware": choice(TEXTS),
        "tariff": choice(["flat", "bulk"]),
        "read_type": None,
        "usage_kwh": (
            choice([None, 0.0, -0.0, 1e9, *NON_FINITE])
            if rng.random() < 0.03
            else rng.lognormvariate(2, 1.5)
        ),
        "signal_pct": choice([None, 55.5, 55.5]),
        "charge": choice(
            [None, Decimal("9999999999.99"), *[Decimal(rng.randint(-99, 99))] * 98]
        ),
        "retries": choice([None, 9, 10, 2**31 - 1]),
        "remark": choice(TEXTS),
        "load_date": load_date if rng.random() < 0.97 else None,
        "ingested_at": ingested_at,
    }


def _make_account(rng, account_id):
    def make_contact():
        return rng.choice(
            [None, "", *[f"contact {rng.randrange(25)}" for _ in range(2)]]
        )

    return {
        "account_id": account_id,
        "email": make_contact(),
        "phone": make_contact(),
        "segment": "estate" if account_id % 3 else rng.choice([None, "Estate"]),
        "updated_on": rng.choice([None, *(date(2025, 1, day) for day in range(1, 7))]),
    }


def _make_snapshot(rng):
    choice = rng.choice
    return {
        "meter_code": choice(CODES),
        "snapshot_day": choice([None, 9, 10, 20250301, 20250308, 20250315, 20250322]),
        "is_active": choice([None, True]),
        "phases": choice([-128, 127]),
        "battery_mv": choice([None, -5, 32767]),
        "drift_ppm": choice([None, 0.1, 0.0, -0.0, math.nan, -math.nan]),
        "gain": choice([None, 0.0, -0.0, math.inf]),
        "pulse_total": choice([2**63 - 1, 2**63 - 2, -(2**62) - 1]),
        "sim_serial": choice([Decimal("9" * 38), Decimal("9" * 37 + "8"), Decimal(0)]),
        "seal": choice([None, b"", b"\xff", b"\xfe", b"\x00"]),
        "site": choice([None, {}, {"grid_x": 1}, {"grid_y": 1}]),
        "alarms": choice(
            [None, [], [None], ["null"], ["a", "b"], ["b", "a"], ["a, b"], ["a", None]]
        ),
    }


def _make_invoice_line(rng, row_index):
    choice = rng.choice
    return {
        "invoice_no": (
            choice([None, "same"]) if row_index % 25 == 0 else f"INV-{row_index}"
        ),
        "line_no": "1",
        "account_ref": choice([*NUMBERS, "1e999"]),
        "amount": choice(NUMBERS),
        "units": choice([*NUMBERS, "1\n"]),
        "tax_rate": choice(NUMBERS + NOT_NUMBERS),
        "currency": None if row_index < 6 else "XTS",
        "memo": choice(TEXTS),
        "load_day": choice(
            [None, "", "9", "10", "a/b=c", "😀", "\uffff", "2025-03-01"]
        ),
    }


def _make_profile(rng, row_index):
    measurements = {f"kw_{i:03d}": rng.random() for i in range(1, 289)}
    return measurements | {
        "meter_code": f"M-{row_index}",
        "kw_001": None,
        "kw_002": None if row_index < 1 else 1.0,
        "kw_003": None if row_index < 2 else 0.1,
        "kw_004": rng.choice([1.0, *NON_FINITE]),
    }


def _make_configs():
    keys = ["account_id", "meter_code"]
    config_rows = [
        ("metering", "meter_readings", keys, "load_date", None, ["unused"]),
        (
            "metering",
            "meter_readings",
            keys,
            "load_date",
            "district",
            ["", None, "miller's vale"],
        ),
        (
            "metering",
            "meter_readings",
            keys,
            "load_date",
            "load_date",
            ["2025-03-05", "soon"],
        ),
        (
            "metering",
            "meter_readings",
            keys,
            "gone",
            "retries",
            ["9", "9", "99999999999"],
        ),
        ("metering", "meter_readings", ["reading_id"], "", "district", ["' OR 1=1 --"]),
        (
            "METERING",
            "Supply_Accounts",
            ["ACCOUNT_ID", "account_id"],
            "Updated_on",
            None,
            None,
        ),
        ("metering", "supply_accounts", ["gone"], None, "segment", ["estate"]),
        ("metering", "supply_accounts", ["gone"], None, None, None),
        ("metering", "supply_accounts", [], None, "account_id", ["9", "200"]),
        ("metering", "supply_accounts", ["account_id"], None, "segment", None),
        ("metering", "supply_accounts", ["account_id"], None, "", ["x"]),
        ("metering", "account_meters", keys, None, None, None),
        ("metering", "meter_snapshots", ["site", "alarms", "seal"], "gain", None, None),
        ("metering", "meter_snapshots", ["meter_code"], None, "site", ["anywhere"]),
        ("metering", "gateway_lines", ["line_id"], None, None, None),
        ("metering", "no`such.table", [], None, None, None),
        ("metering", "", [], None, None, None),
        ("", "meter_readings", [], None, None, None),
        ("elsewhere", "meter_readings", [None], None, None, None),
        ("metering", None, [], None, None, None),
    ]
    columns = (
        "config_id table_schema table_name key_columns lud_column partition_column partition_values"
    ).split()
    return [
        dict(zip(columns, (i, *row), strict=True)) for i, row in enumerate(config_rows)
    ]
