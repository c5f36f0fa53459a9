"""A small synthetic retail dataset with a high rate of edge cases.

Values are sampled from short lists, so ties, duplicates and gaps exactly at a threshold are common.
Some payloads and CSV cells are deliberately corrupted.
"""

import csv
import io
import math
from datetime import datetime, timedelta
from itertools import accumulate
from random import Random

from tests.samples import (
    CSV_HEADER_LINE,
    format_invoice_date,
    make_line,
    make_message,
    encode_payload,
    encode_varint,
)
from tillflow.schema import CSV_HEADERS

COUNTRIES = ["Norway"] * 6 + ["", "042", "nan", "Côte/d:=%25 {x} "]
STOCK_CODES = ["A"] * 4 + [
    "B",
    "B",
    "C",
    "a",
    "007",
    "7",
    "",
    "nan",
    "Ａ",
    "\U0001f36f",
]
CUSTOMERS = [1, 1, 1, 2, 3, -4, 2**53 + 1, None]
DESCRIPTIONS = [
    "JUG",
    " jug ",
    "BIG  JUG",
    "é",
    "É",
    'A, "B"\nC',
    "back\\",
    "\t",
    "  ",
    "",
    None,
]
QUANTITIES = [1, 1, 2, 2, 3, 12, 12, 0, -1, -2, -12, 2**31 - 1, -(2**31)]
PRICES = [2.5] * 8 + [0.5, 1.25, 5.0, 12.5, 250.0, 0.005, 0.0, -1.0, math.nan, math.inf]
INVALID_DATES = [
    "",
    "nan",
    "2/30/2024 1:00",
    "3/7/24 9:05",
    "3/7/2024 24:00",
    "2024-03-07T09:05:30",
]
MALFORMED_CELLS = [
    None,
    "",
    "NA",
    "null",
    "4 pcs",
    "3,75",
    "1.5d",
    " 6 ",
    "4e1",
    "-2.7",
    "1e19",
    "\t1",
]
GAP_MINUTES = [0, 1, 5, 10, 10, 11, 29, 30, 120, 121, 1440]

# UK daylight saving time starts on the last of these dates, skipping 01:00 to 02:00.
START_TIMES = [datetime(2023, 3, 31, 23), datetime(2024, 3, 17), datetime(2024, 3, 31)]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = Random(seed)
    landed_records = [
        record for _, record in _generate_timestamped_lines(rng, first_number=100)
    ]
    new_lines = _generate_timestamped_lines(rng, first_number=240)
    csv_rows = [
        _generate_csv_cells(rng, record)
        for record in landed_records[:80] + [r for _, r in new_lines[:200]]
    ]
    return {
        "invoice_lines": landed_records
        + _generate_recurring_orders()
        + _generate_cutoff_boundary_lines(),
        "topic_messages": _generate_messages(
            rng, new_lines + [(START_TIMES[-1], r) for r in landed_records[:30]]
        ),
        "offset_commits": [
            _generate_offset_commit(rng, commit_id) for commit_id in range(40)
        ],
        "csv_rows": [row | {"row_id": row_id} for row_id, row in enumerate(csv_rows)],
        "csv_files": _generate_export_files(rng, csv_rows),
    }


def _generate_timestamped_lines(
    rng: Random, first_number: int
) -> list[tuple[datetime, dict]]:
    lines, invoice_number = [], first_number
    gaps = rng.choices(GAP_MINUTES, k=25)
    for event_time in START_TIMES:
        items, customer = [], {}
        for gap in gaps:
            event_time += timedelta(minutes=gap)
            invoice_number += rng.choice([0, 1, 1, 1, 2, 9])
            if not items or rng.random() < 0.7:
                items = [_item(rng) for _ in range(rng.choice([1, 2, 5, 14]))]
                customer = _generate_customer(rng)
            invoice_time = event_time - rng.choice(
                [timedelta(0)] * 8 + [timedelta(hours=2), timedelta(900)]
            )
            header = {
                "invoice_no": rng.choice(["{}"] * 8 + ["C{}", "0{}", "nan"]).format(
                    invoice_number
                ),
                "invoice_date": format_invoice_date(invoice_time),
            }
            for item in items:
                record = make_line(**header, **customer, **item)
                if rng.random() < 0.05:
                    record |= _generate_customer(rng)
                if rng.random() < 0.05:
                    record["invoice_date"] = rng.choice(INVALID_DATES)
                lines += [(event_time, record)] * rng.choice([1] * 9 + [3])
    return lines


def _generate_recurring_orders() -> list[dict]:
    """Generate identical orders over several hours, mostly ten minutes apart."""
    minutes = accumulate([0, 10, 10, 11, 10, 9] * 4)
    times = (
        format_invoice_date(START_TIMES[-1] + timedelta(minutes=n)) for n in minutes
    )
    return [
        make_line(invoice_no=str(995 + n), invoice_date=time)
        for n, time in enumerate(times)
    ]


def _generate_cutoff_boundary_lines() -> list[dict]:
    dates = [(8, "4/1/2023 0:00"), (9, "3/31/2023 23:59"), (9, "nan"), (10, "nan")]
    return [
        make_line(customer_id=customer_id, invoice_date=date)
        for customer_id, date in dates
    ]


def _item(rng: Random) -> dict:
    code = rng.choice(STOCK_CODES)
    return {
        "stock_code": code,
        "description": rng.choice(
            [f"item {code.lstrip('0')}", rng.choice(DESCRIPTIONS)]
        ),
        "quantity": rng.choice(QUANTITIES),
        "unit_price": rng.choice(PRICES),
    }


def _generate_customer(rng: Random) -> dict:
    return {"customer_id": rng.choice(CUSTOMERS), "country": rng.choice(COUNTRIES)}


def _generate_messages(rng: Random, lines: list[tuple[datetime, dict]]) -> list[dict]:
    """Encode the lines as messages that arrive out of order. One partition's offsets cross 2^32."""
    messages = []
    offsets = {0: 0, 1: 65_500, 5: 2**32 - 50}
    for event_time, record in rng.sample(lines, len(lines)):
        partition = rng.choice([0, 0, 1, 5])
        offsets[partition] += rng.choice([1, 1, 1, 4])
        sent_at = event_time + timedelta(
            minutes=rng.choice([0, 0, 0, -3, 5, 10, 19, 20, 3000])
        )
        sent_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        payload = encode_payload(record)
        edge_case_payloads = [
            None,
            b"",
            payload[:-1],
            b"{}",
            payload + b"\x00",
            payload + b"\x02\x06web",
        ]
        edge_cases = [
            {"msg_value": value}
            for value in [*edge_case_payloads, payload + encode_varint(2)]
        ]
        edge_cases += [{"msg_key": None}, {"msg_key": b"\xff"}]
        overrides = rng.choice(edge_cases) if rng.random() < 0.15 else {}
        metadata = {"partition_id": partition, "sent_at": sent_at}
        messages.append(
            make_message(offsets[partition], record, **metadata, **overrides)
        )
    return messages


def _generate_offset_commit(rng: Random, commit_id: int) -> dict:
    group = rng.choice(["sql-writer", "sql-writer", "SQL-writer", "audit"])
    partition, start_offset = rng.choice(
        [(0, 0), (9, 0)] + [(1, 65_500)] * (group != "audit")
    )
    return {
        "commit_id": commit_id,
        "group_name": group,
        "partition_id": partition,
        "next_offset": start_offset + rng.randrange(300),
        "committed_at": START_TIMES[-1] + timedelta(hours=rng.choice([0, 1, 30, 80])),
        "is_savepoint": rng.random() < 0.5,
    }


def _generate_csv_cells(rng: Random, record: dict) -> dict:
    cells = {
        name: None if value is None else str(value) for name, value in record.items()
    }
    if rng.random() < 0.25:
        cells[rng.choice(list(cells))] = rng.choice(MALFORMED_CELLS)
    return cells


def _generate_export_files(rng: Random, rows: list[dict]) -> list[dict]:
    def generate_csv_bytes(fields: list[str], **dialect) -> bytes:
        buffer = io.StringIO()
        writer = csv.writer(buffer, **dialect)
        writer.writerow(CSV_HEADERS.get(name, name) for name in fields)
        for row in rng.sample(rows, 40):
            cells = [row.get(name, "x") for name in fields]
            writer.writerow(rng.choice([cells] * 12 + [cells[:-2], [*cells, ""], []]))
        return buffer.getvalue().encode("latin-1", "replace")

    fields = list(CSV_HEADERS)
    standard_csv = generate_csv_bytes(fields, lineterminator="\n")
    contents = [
        standard_csv,
        generate_csv_bytes(
            ["", *reversed(fields), "Till", "country"], quoting=csv.QUOTE_ALL
        ),
        b"\n\r\n"
        + generate_csv_bytes(
            [name for name in fields if name != "description"]
        ).rstrip(),
        generate_csv_bytes(fields[:-1]),
        CSV_HEADER_LINE.replace(",", ";").encode(),
        CSV_HEADER_LINE.encode(),
        b"",
        standard_csv,
        b"",
    ]
    return [
        {
            "file_id": 50 - 3 * index,
            "file_name": f"export-{index % 5}.csv",
            "arrived_at": START_TIMES[-1] + timedelta(hours=index),
            "file_bytes": content,
        }
        for index, content in enumerate(contents)
    ]
