"""Generate random, synthetic source tables with far more data quality issues than real exports.

Low-cardinality values make ties, zero-sum totals and duplicate keys common. The data is skewed:
one vendor, brand and store account for about a third of the rows.
"""

from __future__ import annotations

import csv
import io
from datetime import date, timedelta
from random import Random

from provender.sources.schemas import DATE, SOURCE_SCHEMAS, get_export_name

_NAMES = [
    "Alder & Co",
    "BIRCH, INC.",
    'Cedar "Old" Cellars',
    "Dörr GmbH",
    "雪 Imports",
    "NA",
]
_PADDING = ["", "", "", " ", "\t", "\u00a0", "\u3000", "\n", "\r\n"]
_DESCRIPTIONS = [
    "Gin",
    "gin",
    "Añejo Rum",
    'Red, "Reserve"',
    "🍷 Port",
    "back\\slash",
    "#1",
    "",
    " ",
]
_VOLUMES = [
    "750",
    " 750.0 ",
    "7.5e2",
    "750 mL",
    "Unknown",
    "",
    "-1",
    ".5",
    "NaN",
    "٧٥٠",
]
_QUANTITIES = [1, 1, 2, 3, 4, 6, 12, 40, 0.5, 2.125, 0, -1, -6]
_PRICES = [5, 5, 6.25, 8, 9.99, 12.0005, 20, 0, -3]
_DOLLARS = [10, 10, 25, 99.995, 0.005, 400, 1200, 9000, 30_000, 0, -10, -400]
_UNPARSEABLE_VALUES = [
    "NA",
    " N/A ",
    "NULL",
    "NaN",
    "$5.99",
    "1,005.99",
    "inf",
    "#12",
    "12.5",
    ".5",
    "5.",
    "2025-02-30",
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for the six source tables, landed CSV lines, vendor terms and vendor quotes."""
    rng = Random(seed)
    row_counts = {
        "purchases": 700,
        "store_sales": 900,
        "purchase_prices": 40,
        "vendor_invoice": 150,
    }
    tables = {
        name: _generate_rows(rng, name, row_counts.get(name, 80))
        for name in SOURCE_SCHEMAS
    }
    return {
        **tables,
        "landed_csv_lines": _generate_landed_lines(rng),
        **_generate_planning_tables(rng),
    }


def _generate_planning_tables(rng: Random) -> dict[str, list[dict]]:
    def sample_rows(count: int, **choices: list) -> list[dict]:
        return [
            {k: rng.choice([*v, None]) for k, v in choices.items()}
            for _ in range(count)
        ]

    vendors = range(1, 24)
    percentages = [-5, 0, 10, 50, 100, 140]
    return {
        "vendor_terms": sample_rows(
            25,
            vendor_number=vendors,
            return_limit_pct=percentages,
            restocking_fee_pct=percentages,
        ),
        "vendor_quotes": sample_rows(
            200,
            vendor_number=vendors,
            brand=range(9, 30),
            unit_cost=_PRICES,
            max_units=_QUANTITIES,
        ),
    }


def _generate_rows(rng: Random, table_name: str, count: int) -> list[dict]:
    rows: list[dict] = []
    for index in range(count):
        row = (
            rng.choice(rows)
            if rows and rng.random() < 0.06
            else _generate_row(rng, table_name)
        )
        rows.append({**row, "row_no": 3 * index + rng.randrange(3)})
    rng.shuffle(rows)
    return rows


def _generate_row(rng: Random, table_name: str) -> dict:
    choice = rng.choice
    is_hot_key = rng.random() < 0.33
    vendor = 1 if is_hot_key else rng.randrange(1, 19)
    brand = (
        10
        if is_hot_key
        else 10 + vendor + rng.randrange(4 if table_name == "purchases" else 5)
    )
    store = 1 if is_hot_key else rng.randrange(1, 5)
    base_date = date(2023, 12, 20) + timedelta(days=rng.randrange(390))
    po_number = (base_date - date(2023, 12, 20)).days // 9
    name = (
        f"{_NAMES[vendor % 6]} {vendor % 15}"
        if rng.random() < 0.93
        else choice(["", " "])
    )
    values = {
        "vendor_number": vendor,
        "vendor_no": vendor,
        "vendor_name": choice(_PADDING)
        + choice([name, name, name.lower()])
        + choice(_PADDING),
        "brand": brand,
        "store": store,
        "description": choice(_DESCRIPTIONS) + choice(_PADDING),
        "inventory_id": choice(
            [f"{store}_ELM_{brand}", f"0{store}_ELM_{brand}", f"{store}__{brand}"]
        ),
        "po_number": po_number,
        "po_date": base_date,
        "sales_date": base_date,
        "receiving_date": base_date
        + timedelta(days=choice([-20, -2, 0, 3, 5, 7, 9, 14])),
        "invoice_date": base_date + timedelta(days=choice([0, 10, 20])),
        "pay_date": base_date + timedelta(days=choice([5, 40, 90])),
        "volume": choice(_VOLUMES) if table_name == "purchase_prices" else 750,
        "package_size": "750mL",
        "classification": choice([1, 2]),
        "approval": choice(["", 'held, "see note"\nsecond line']),
        **{
            column: choice(_QUANTITIES)
            for column in ("quantity", "sales_quantity", "on_hand")
        },
        **{
            column: choice(_PRICES)
            for column in ("price", "purchase_price", "sales_price")
        },
        **{column: choice(_PRICES) for column in ("freight", "excise_tax")},
        **{column: choice(_DOLLARS) for column in ("dollars", "sales_dollars")},
    }
    columns = SOURCE_SCHEMAS[table_name].names[1:]
    return {column: values[column] for column in columns if rng.random() > 0.05}


def _generate_landed_lines(rng: Random) -> list[dict]:
    lines = []
    for file_id, table_name in enumerate(
        [*SOURCE_SCHEMAS] * 3 + ["store_sales"] * 2, start=1
    ):
        fields = SOURCE_SCHEMAS[table_name].fields[1:]
        fields = rng.sample(fields, len(fields) - (file_id % 5 == 0))
        header = [field.name.title().replace("_", "") for field in fields] + ["Note"]
        file_lines = [_format_csv_line(header)]
        for _ in range(30):
            row = _generate_row(rng, table_name)
            line = _format_csv_line(
                [
                    *(
                        _generate_csv_cell(rng, row.get(f.name), f.dataType)
                        for f in fields
                    ),
                    "x",
                ]
            )
            file_lines.append(
                rng.choice([line] * 20 + ["", None, line[:9], f"{line},", f'"{line}'])
            )
        # File 19 has a malformed header and file 20 has no header.
        file_lines[0] = '"' + file_lines[0] if file_id == 19 else file_lines[0]
        lines += [
            dict(
                file_id=file_id,
                line_no=line_no,
                source_name=get_export_name(table_name),
                line_text=text,
            )
            for line_no, text in enumerate(file_lines, start=1)
            if (file_id, line_no) != (20, 1)
        ]
    lines += rng.choices(lines, k=80)
    rng.shuffle(lines)
    return lines


def _generate_csv_cell(rng: Random, value, data_type) -> str:
    if value is None or rng.random() < 0.04:
        return rng.choice(["", *_UNPARSEABLE_VALUES])
    if data_type == DATE:
        return rng.choice(
            [value.isoformat(), f"{value.month}/{value.day}/{value.year}"]
        )
    if isinstance(value, int):
        return rng.choice(
            [f"{value}", f"{value}", f" {value}.0", f"{value:04d}", f"{value}e0"]
        )
    return str(value).replace("\r", "").replace("\n", "")


def _format_csv_line(cells: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(cells)
    return buffer.getvalue()
