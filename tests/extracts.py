"""Helpers for building small test extracts and files. All rows, including corrupted ones, are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.tables import (
    SCHEMAS,
    USAGE_MEASURES,
    get_file_fields,
    table_path,
)
from tests.brute_force import hash_bucket

Rows = Sequence[Mapping[str, object]]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
}

# The last two sort one way by code point and the other way by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "café",
    "café",
    'say "hi", then; go',
    "back\\slash",
    "NULL",
    "～",
    "\U0001f45e",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "?",
    "1,5",
    "$3",
    "NaN",
    " 2 ",
    "1e2",
    "-7.25",
    "+3",
    "0",
    ".5",
)
EDGE_CASE_DATES = (
    None,
    "?",
    "31/01/2024",
    "2024-02-30",
    "2024-2-3",
    " 2024-01-05",
    "2024-01-05 10:00",
    "2024-02-29",
)


def arrow_schema(table_name: str) -> pa.Schema:
    column_defs = (column_def.split() for column_def in SCHEMAS[table_name].split(","))
    return pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in column_defs
    )


def write_parquet(path: Path | str, table_name: str, rows: Rows) -> None:
    """Write rows to Parquet with an extract's schema, filling missing columns with null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), arrow_schema(table_name)), path)


def write_extracts(data_dir: Path, **tables: Rows) -> str:
    """Write all extracts to ``data_dir``. Those not provided are written as empty tables."""
    for table_name in SCHEMAS:
        write_parquet(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def write_delimited(
    path: Path, header: Sequence[str], rows: Iterable[Iterable], separator: str = ","
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter=separator, lineterminator="\n").writerows(
            [header, *rows]
        )
    return str(path)


class _RandomDataGenerator(random.Random):
    def mostly(self, value, edge_cases: Sequence, edge_case_rate: float = 0.04):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def text(self, *values: str):
        return self.mostly(self.choice(values), EDGE_CASE_STRINGS)

    def number(self, value: float):
        return self.mostly(f"{value:.2f}", EDGE_CASE_NUMBERS)

    def skewed(self, hot_value, value):
        return hot_value if self.random() < 1 / 3 else value

    def account(self, hot_key: str = "41"):
        return self.mostly(
            self.skewed(hot_key, str(self.randrange(330))),
            (None, "", "41 ", "041", "x7"),
        )

    def with_copies(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 20)


def _generate_telecom_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    subscribers = [
        {
            "customer_id": rng.mostly(
                rng.skewed("C-hot", f"C-{rng.randrange(120)}"), EDGE_CASE_STRINGS, 0.1
            ),
            "gender": rng.text("Female", "Male", "male "),
            "senior_citizen": rng.choice(("0", "1", None)),
            "sim_number": str(700_000_000_000 + i),
            "tenure_months": rng.choice(("3", "+12", " 7 ")),
            "contract_kind": rng.mostly(f"plan {i}", EDGE_CASE_STRINGS, 0.1),
            "monthly_charges": rng.mostly(
                f"{rng.uniform(15, 120):.2f}", EDGE_CASE_NUMBERS, 0.2
            ),
            "delivery_no": rng.choice((1, 2, 5)),
        }
        for i in range(320)
    ]
    usage = []
    for _ in range(600):
        churned = rng.random() < 0.3
        measures = {name: float(rng.randrange(12)) for name in USAGE_MEASURES}
        measures["total_day_minutes"] = rng.skewed(
            180.0, rng.gauss(260 if churned else 150, 40)
        )
        usage.append(
            {
                "state": rng.skewed("QA", rng.text("QB", "QC", "qa")),
                "account": rng.mostly(f"T{rng.randrange(500)}", EDGE_CASE_STRINGS),
                "area_code": "020",
                "phone_number": "000-0000",
                "international_plan": rng.text("no", "no", "yes"),
                "voice_mail_plan": rng.text("no", "yes"),
                **{
                    name: rng.mostly(value, (None, float("nan"), -0.0), 0.01)
                    for name, value in measures.items()
                },
                "churn": rng.mostly(
                    "yes" if churned else "no", ("YES", " no", "", None)
                ),
            }
        )
    return {
        "subscribers": rng.with_copies(subscribers),
        "call_usage": rng.with_copies(usage),
    }


def _generate_bank_tables(rng: _RandomDataGenerator) -> dict[str, Rows]:
    regions = ["north", "north", "north", "south", "south", "east", *EDGE_CASE_STRINGS]
    districts = [
        {
            **{
                f"a{col_index}": f"{rng.uniform(1, 900):.1f}"
                for col_index in range(4, 17)
            },
            "a1": str(i),
            "a3": region,
        }
        for i, region in enumerate(regions)
    ]
    districts[5]["a13"], districts[6]["a16"], districts[1]["a11"] = "?", "NaN", " 1e3 "
    accounts = [
        {
            "account_id": account_id,
            "district_id": rng.mostly(
                rng.skewed("1", str(rng.randrange(len(regions)))), (None, "01", "99")
            ),
            "frequency": rng.text(
                "POPLATEK MESICNE",
                "POPLATEK MESICNE",
                "POPLATEK TYDNE",
                "POPLATEK PO OBRATU",
            ),
        }
        for account_id in [*map(str, range(320)), "x7", "041"]
    ]
    transactions = [
        {
            "trans_id": rng.skewed(7, rng.randrange(3000)),
            "account_id": rng.account(),
            "booked_on": rng.mostly(
                f"2024-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}",
                EDGE_CASE_DATES,
            ),
            "direction": rng.text("credit", "debit"),
            "channel": rng.text("card", "cash"),
            "amount": rng.number(rng.lognormvariate(4, 1)),
            "memo": rng.mostly(None, EDGE_CASE_STRINGS),
            "delivery_no": rng.choice((1, 2, 3, 9)),
        }
        for _ in range(1800)
    ]
    loans = [
        {
            "loan_id": i,
            "account_id": rng.account("7"),
            "amount": rng.number(5000),
            "status": rng.text(*"ABCCD"),
        }
        for i in range(240)
    ]
    orders = [
        {
            "order_id": -i,
            "account_id": rng.account(),
            "amount": rng.number(80),
            "purpose": rng.text("lease"),
        }
        for i in range(200)
    ]
    dispositions = [
        {
            "disp_id": i,
            "holder_id": rng.mostly(rng.skewed(3, i // 2), [None]),
            "account_id": rng.account(),
        }
        for i in range(220)
    ]
    cards = [
        {"card_id": i, "disp_id": rng.mostly(rng.skewed(5, 3 * i), [None])}
        for i in range(90)
    ]
    return {
        "bank_districts": districts,
        "bank_accounts": accounts,
        "bank_transactions": rng.with_copies(transactions),
        "bank_loans": loans,
        "bank_orders": orders,
        "bank_holders": [{"holder_id": i} for i in range(100)],
        "bank_dispositions": dispositions,
        "bank_cards": cards,
    }


def _generate_ledger_rows(rng: _RandomDataGenerator) -> Rows:
    lines = []
    for _ in range(1200):
        pairs = rng.choice((1, 1, 1, 2, 6, 24, -1))
        lines.append(
            {
                "codigo": rng.text(f"P-{rng.randrange(150)}"),
                "material": rng.text("cuero", "lona"),
                "color": rng.text("negro", "azul"),
                "item": rng.text("bota", "botín"),
                "marca": rng.text("Alfa", "Beta", "ALFA"),
                "almacen": rng.text("Norte", "Sur"),
                "boleta": rng.skewed("B-hot", rng.text(f"B-{rng.randrange(900)}")),
                "cliente": rng.skewed(
                    "VENTA MOSTRADOR", rng.text(f"C{rng.randrange(200)}")
                ),
                "pares": rng.number(pairs),
                "t_cajas": rng.number(pairs / 12),
                "total_usd": rng.number(pairs * 50),
                "pago_usd": rng.number(pairs * rng.choice((19.9, 45.5, 80))),
            }
        )
    return [
        {**line, "line_id": 9000 - i} for i, line in enumerate(rng.with_copies(lines))
    ]


def _generate_landed_lines(
    rng: _RandomDataGenerator, feed: str, table_name: str, rows: Rows, separator: str
) -> Rows:
    def format_field(value) -> str:
        text = (
            "" if value is None else str(value).replace('"', "").replace("nan", "NaN")
        )
        return f'"{text}"' if separator in text or rng.random() < 0.1 else text

    def format_line(row: Mapping) -> str:
        fields = [format_field(row.get(name)) for name in get_file_fields(table_name)]
        edge_cases = (
            [],
            ["  "],
            fields[:2],
            [*fields, ""],
            [*fields, "surplus"],
            [""] * len(fields),
            get_file_fields(table_name),
        )
        return separator.join(
            rng.mostly(fields, edge_cases[: 6 if feed == "subscribers" else 7], 0.2)
        )

    header = separator.join(map(format_field, get_file_fields(table_name)))
    files = {
        "a whole": list(enumerate([header, *map(format_line, rows[:80])], start=1)),
        "b header only": [(1, header)],
        "c no header": list(enumerate(map(format_line, rows[80:100]), start=2)),
        "d far apart": [
            (1, header),
            *((1_500_000 * i, format_line(rows[i])) for i in range(1, 9)),
        ],
    }
    return [
        {
            "file_name": f"in box/{feed} {name}.txt",
            "line_no": line_no,
            "feed": feed,
            "raw_line": text,
        }
        for name, lines in files.items()
        for line_no, text in lines
    ]


def generate_dirty_extracts(seed: int = 11) -> dict[str, Rows]:
    """Generate all extracts with nulls, duplicates, edge-case strings, malformed numbers, orphaned keys and a hot key."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_telecom_tables(rng),
        **_generate_bank_tables(rng),
        "shoe_ledger": _generate_ledger_rows(rng),
    }
    feeds = {
        "subscribers": "subscribers",
        "usage": "call_usage",
        "ledger": "shoe_ledger",
    }
    landing_lines = _generate_landed_lines(
        rng, "transactions", "bank_transactions", tables["bank_transactions"], ";"
    )
    for feed, table_name in feeds.items():
        landing_lines += _generate_landed_lines(
            rng, feed, table_name, tables[table_name], ","
        )
    rng.shuffle(landing_lines)
    return {**tables, "landing_lines": landing_lines}


def with_loans_repaid(tables: dict[str, Rows]) -> dict[str, Rows]:
    """Return the extracts with every performing loan (status C) marked as repaid (status A)."""
    loans = [
        {**loan, "status": "A"} if loan["status"] == "C" else loan
        for loan in tables["bank_loans"]
    ]
    return {**tables, "bank_loans": loans}


def generate_bank_model_extracts(seed: int = 3) -> dict[str, Rows]:
    """Generate bank extracts in which account activity predicts borrowing and unemployment predicts default.

    Includes some dirty rows. Status B and the last district's region occur only among holdout accounts.
    """
    rng = _RandomDataGenerator(seed)
    district_stats = [
        {f"a{col_index}": rng.uniform(1, 9) for col_index in range(4, 17)}
        for _ in range(13)
    ]
    district_stats[0]["a4"] = 1e5
    regions = ["north", "", " "] * 4 + ["held out"]
    districts = [
        {
            "a1": str(i),
            "a3": regions[i],
            **{name: f"{value:.2f}" for name, value in stats.items()},
        }
        for i, stats in enumerate(district_stats)
    ]
    accounts, loans, transactions = (
        [{"account_id": "41", "frequency": "INTERNAL"}],
        [],
        [],
    )
    for i in range(100, 1500):
        account_id, is_holdout, txn_count = (
            str(i),
            hash_bucket(i) >= 70,
            rng.randint(1, 12),
        )
        district_id = (
            12 if is_holdout and i % 50 == 0 else rng.skewed(0, rng.randrange(12))
        )
        frequency = rng.text("POPLATEK MESICNE", "POPLATEK TYDNE")
        accounts.append(
            {
                "account_id": account_id,
                "district_id": str(district_id),
                "frequency": frequency,
            }
        )
        transactions += [
            {"account_id": account_id, "amount": rng.number(rng.uniform(5, 99))}
            for _ in range(txn_count)
        ]
        for _ in range((rng.gauss(txn_count, 2) > 7) * rng.mostly(1, [2])):
            defaulted = rng.gauss(district_stats[district_id]["a13"], 2) > 5
            status = (
                rng.choice("DDB" if is_holdout else "D")
                if defaulted
                else rng.text("A", "C", "C")
            )
            loans.append(
                {"loan_id": len(loans), "account_id": account_id, "status": status}
            )
    transactions += [{"account_id": "41", "amount": "1"}] * (len(transactions) // 2)
    return {
        "bank_districts": districts,
        "bank_accounts": accounts,
        "bank_loans": loans,
        "bank_transactions": [
            {**row, "trans_id": i, "delivery_no": 1}
            for i, row in enumerate(transactions)
        ],
    }
