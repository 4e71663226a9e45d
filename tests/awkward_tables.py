"""Build copies of the small test tables with synthetic edge cases and corrupt records."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import INF, NAN

# Strings that can break quoting, sorting or SQL generation.
EDGE_CASE_STRINGS = [
    "",
    "NA",
    "it's",
    "a\\b",
    "${env:HOME}",
    "a.b`c",
    "\U0001f3e0",
    "￮",
    "x y",
]
NUMERIC_STRINGS = [
    " 12 ",
    "+.5",
    "5.",
    "1e3",
    "1E400",
    "-0",
    "1d",
    "0x1F",
    "\t7",
    "１２",
    "inf",
    ".",
]
_NON_NULL_COLUMNS = ("id", "sale_price", "message_id", "sent_at", "received_at")


def _corrupt_features(rows, dice):
    for row in rows:
        if dice.random() < 1 / 3:
            row["neighborhood"] = "Crowded"
        for column in ("neighborhood", "exterior_1st", "garage_type", "fence"):
            if dice.random() < 0.08:
                row[column] = dice.choice([None, *EDGE_CASE_STRINGS])
        for column in ("lot_frontage", "garage_area", "bsmt_fin_sf1", "garage_yr_blt"):
            if dice.random() < 0.05:
                row[column] = dice.choice([NAN, INF, -INF, -0.0, 200.0, -3.5])
        row["bsmt_half_bath"] = None
        row["functional"] = None
        row["kitchen_abv_gr"] = 1
        row["screen_porch"] = 0 if dice.random() < 0.99 else 50
        row["central_air"] = "Y"
    rows[0].update(
        {column: None for column in rows[0] if column not in _NON_NULL_COLUMNS}
    )


def _corrupt_homes(rows, dice):
    _corrupt_features(rows, dice)
    for row, boundary_id in zip(rows[1:], [-5, 0, 2**62, 2**62 + 1, 2**63 - 1]):
        row["id"] = boundary_id
    if "sale_price" in rows[0]:
        for row, price in zip(rows[10:], [None, NAN, INF, -INF, 0.0, -1.0]):
            row["sale_price"] = price
    return rows


def _corrupt_warehouse(rows, dice):
    for row in rows:
        if dice.random() < 0.2:
            row["garage_area"] = dice.choice(NUMERIC_STRINGS)
        if dice.random() < 0.1:
            row["garage_cars"] = dice.choice([NAN, INF])
    duplicates_after_cleaning = [
        {**rows[0], "id": 1, "alley": token} for token in ("NA", "null", None)
    ]
    conflicting_rows = [{**row, "id": 2} for row in rows[:60]]
    return [*rows, *duplicates_after_cleaning, *conflicting_rows, *[rows[5]] * 60]


def _corrupt_lines(rows, dice):
    fields = next(
        row["line_text"] for row in rows[1:] if '"' not in row["line_text"]
    ).split(",")

    def build_line(home_id, position, field):
        return ",".join(
            [str(home_id), *fields[1:position], field, *fields[position + 1 :]]
        )

    quoting_cases = [
        '"a,b"',
        '"a""b"',
        '""',
        '"NA"',
        '"open',
        '"a"b',
        'a"b',
        ' "a"',
        '"""',
        "a\rb",
    ]
    lines = [
        build_line(i, 7, field)
        for i, field in enumerate(quoting_cases + EDGE_CASE_STRINGS)
    ]
    lines += [build_line(100 + i, 3, field) for i, field in enumerate(NUMERIC_STRINGS)]
    lines += [
        build_line(200 + i, 8, field)
        for i, field in enumerate([*NUMERIC_STRINGS, "2147483648"])
    ]
    lines += [
        build_line(key, 7, "x")
        for key in (" +301 ", '"302"', "3.0", "9" * 20, '"id"', "ID")
    ]
    lines += [
        build_line(400, 7, '"' + 'long "" text, ' * 3000 + '"'),
        "",
        " ",
        ",",
        '"',
    ]
    file_names = ["late file+1%.csv", "_hidden/é.csv"]
    extra_rows = [
        {"line_id": -i, "file_name": dice.choice(file_names), "line_text": line}
        for i, line in enumerate(lines, start=1)
    ]
    return [*rows, *extra_rows]


def _corrupt_feed(rows, dice):
    rows = list({row["message_id"]: row for row in rows}.values())
    is_price_feed = "sale_price" in rows[0]
    if not is_price_feed:
        _corrupt_features(rows, dice)
    start = datetime(2024, 3, 10, 2, 30)
    microsecond = timedelta(microseconds=1)
    month = timedelta(days=30)
    offsets = (
        [-microsecond, timedelta(0), month, month + microsecond]
        if is_price_feed
        else [timedelta(0)]
    )
    for row in rows[::3]:
        sent_at = start + dice.choice(offsets)
        delay = timedelta(hours=1) + dice.choice(
            [timedelta(0), microsecond, timedelta(days=200)]
        )
        row.update(id=77, sent_at=sent_at, received_at=sent_at + delay)
    for row in rows[1:20:3] if is_price_feed else ():
        row["sale_price"] = dice.choice([None, NAN, INF, 0.0])
    return [*rows, *rows[::4]]


_CORRUPTORS_BY_TABLE = {
    "homes_train": _corrupt_homes,
    "homes_test": _corrupt_homes,
    "warehouse_train": _corrupt_warehouse,
    "warehouse_test": _corrupt_warehouse,
    "csv_train": _corrupt_lines,
    "csv_test": _corrupt_lines,
    "home_feed": _corrupt_feed,
    "price_feed": _corrupt_feed,
}


def write_edge_case_tables(source_dir, target_dir):
    """Write shuffled copies with hot keys, all-null columns, boundary values and edge-case text."""
    for table_name, corrupt in _CORRUPTORS_BY_TABLE.items():
        rng = random.Random(table_name)
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = corrupt(table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            f"{target_dir}/{table_name}.parquet",
        )
