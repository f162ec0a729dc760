"""Snapshot builders for tests. All people, places and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardline.schema import (
    ADMISSIONS,
    APPOINTMENT_EDITS,
    APPOINTMENTS,
    BIGINT,
    BILLING,
    DATE,
    DOCTORS,
    INGESTION_METADATA,
    INT,
    LANDING_LINES,
    MONEY,
    PATIENT_EDITS,
    PATIENTS,
    RUN_AUDIT,
    SOURCE_TABLES,
    TEXT,
    Table,
)

ALL_TABLES = (
    *SOURCE_TABLES,
    LANDING_LINES,
    PATIENT_EDITS,
    APPOINTMENT_EDITS,
    INGESTION_METADATA,
    RUN_AUDIT,
)

# A dataset small enough to compute expected results by hand, with one case per cleaning rule.
SMALL_FILES = {
    PATIENTS: """\
1,P1,17.0,Female,A,2024-01-31,None
2,P2,18.0,Male,A,2024-01-01,Private
2,P2,18.0,Male,A,2024-01-01,Private
3,P3,,Other,B,2024-02-29,Government
4,P4,76.0,Female,B,2024-02-01,Corporate
4,P4,75.0,Female,B,2024-02-01,Corporate
5,P5,76.0,,C,2024-04-15,Private
""",
    DOCTORS: """\
1,Doc1,Cardiology,Spec1,10
2,Doc2,,Spec2,1
""",
    APPOINTMENTS: """\
1,1,1,2024-03-01,Completed,New
2,2,1,2024-03-01,Completed,Follow-up
3,99999,1,2024-03-01,Cancelled,New
4,,1,2024-03-02,Scheduled,New
5,3,77,2024-03-02,No-show,Emergency
6,4,2,2024-04-01,Scheduled,Consultation
""",
    ADMISSIONS: """\
1,1,Cardiology,2024-02-28,2024-03-01
2,2,Cardiology,2024-02-28,2024-03-04
3,3,Oncology,2024-03-10,
4,99999,Oncology,2024-03-10,2024-03-11
""",
    BILLING: """\
1,1,1.0,1000.00,200.00,800.00
2,2,1.0,500.00,0.00,500.00
3,3,,700.00,100.00,600.00
4,99999,2.0,900.00,0.00,900.00
5,3,3.0,1000.00,200.00,799.99
6,1,4.0,600.00,100.00,500.00
""",
}

EDGE_CASE_TEXTS = (
    "Vale, Ada",
    'Ada "Al" Vale',
    '"',
    '""',
    "ends in \\",
    '\\"',
    "two\nlines",
    "carriage\rreturn",
    "both\r\nends",
    " padded ",
    " ",
    "\t",
    "#remark",
    "None",
    "NA",
    "null",
    "Åse Øby",
    "山田 花子",
    "Ａ wide",
    "\U0001f3e5 astral",
    "note " * 1000,
)
MALFORMED_FIELDS = (
    *(
        "35.5",
        "42.",
        ".5",
        "+7",
        "1e3",
        " 7",
        "7 ",
        "seven",
        "٧",
        "$1,200.00",
        "-0.0",
        "007",
        "42.000",
    ),
    *(
        "2147483648",
        "9223372036854775807.0",
        "9223372036854775808",
        "99999999.995",
        "-0.005",
        "1.004999",
    ),
    *(
        "2024-02-30",
        "2024-2-3",
        "2024-02-29",
        "2023-02-29",
        "0000-01-01",
        "2024-01-01T00:00",
    ),
)


def write_snapshot(folder: Path, tables: Mapping[Table, Sequence[tuple]]) -> str:
    """Write a Parquet snapshot and return its path. Tables that are not provided are written empty."""
    for table in ALL_TABLES:
        rows = [
            dict(zip(table.columns, row, strict=True)) for row in tables.get(table, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(table.schema)),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def write_small_files(folder: Path) -> str:
    """Write the small dataset as CSV files in a landing directory."""
    folder.mkdir(exist_ok=True)
    for table, lines in SMALL_FILES.items():
        (folder / table.file_name).write_text(",".join(table.columns) + "\n" + lines)
    return str(folder)


def small_tables() -> dict[Table, list[tuple]]:
    """Return the small dataset as typed rows, keyed by table."""
    parsers = {
        BIGINT: _parse_int,
        INT: _parse_int,
        TEXT: str,
        DATE: date.fromisoformat,
        MONEY: Decimal,
    }

    def parse_line(table: Table, line: str) -> tuple:
        fields = zip(table.schema, line.split(","), strict=True)
        return tuple(
            parsers[field.dataType](text) if text else None for field, text in fields
        )

    return {
        table: [parse_line(table, line) for line in lines.splitlines()]
        for table, lines in SMALL_FILES.items()
    }


def _parse_int(text: str) -> int:
    return int(Decimal(text))


class _DirtyDataGenerator(random.Random):
    """Generates dirty data from narrow value ranges so that ties and key collisions are common."""

    HIGHEST_IDS = {
        "patient_id": 50,
        "doctor_id": 10,
        "appointment_id": 380,
        "admission_id": 110,
        "bill_id": 140,
    }
    CHOICES = {
        "name": ["Ada Vale", "ADA VALE", "adavale", "Ólöf Ek", "ólöf ek", ""] * 4
        + list(EDGE_CASE_TEXTS),
        "age": [-3, 0, 17, 18, 35, 36, 55, 56, 75, 76, 999],
        "gender": ["Female", "Male", "male ", ""],
        "city": ["Norby", "nor by", "Eastwick", "NA", " ", ""],
        "insurance_type": ["Private", "None", "private", "Government", ""],
        "department": [
            "Cardiology",
            "Cardiology",
            "Oncology",
            "oncology",
            " Oncology",
            "",
        ],
        "specialization": EDGE_CASE_TEXTS,
        "experience_years": [1, 35],
        "status": [
            "Completed",
            "Completed",
            "Completed",
            "No-show",
            "Cancelled",
            "Scheduled",
            "completed",
            "",
        ],
        "visit_type": ["New", "Follow-up", "NEW", "Telephone"],
    }

    def value(self, column: str, is_key: bool = False):
        if self.random() < 0.08:
            return None
        if column in self.CHOICES:
            return self.choice(self.CHOICES[column])
        if column.endswith("_date"):
            return date(2025, 5, 20) + timedelta(days=self.randrange(80))
        if column not in self.HIGHEST_IDS:
            return (
                Decimal(
                    self.choice(
                        [
                            0,
                            -1250,
                            99_999_999_99,
                            *self.choices(range(50_000, 90_000), k=20),
                        ]
                    )
                )
                / 100
            )
        if self.random() < 0.03:
            return self.choice([0, -1, 2**63 - 1, -(2**63)])
        return (
            1
            if not is_key and self.random() < 1 / 3
            else self.randint(1, self.HIGHEST_IDS[column])
        )

    def row(self, table: Table) -> dict:
        row = {
            column: self.value(column, column == table.key) for column in table.columns
        }
        if table is ADMISSIONS and row["admission_date"] and self.random() < 0.8:
            row["discharge_date"] = row["admission_date"] + timedelta(
                days=self.randrange(4)
            )
        if table is BILLING and self.random() < 0.7:
            row["service_charges"], row["insurance_amount"] = Decimal(
                self.randrange(500, 900)
            ), Decimal("100.25")
            row["total_bill"] = row["service_charges"] - row["insurance_amount"]
        return row

    def rows(self, table: Table, size: int) -> list[tuple]:
        rows = [self.row(table) for _ in range(size)]
        rows[0] |= {column: 1 for column in table.columns if column in self.HIGHEST_IDS}
        rows += self.choices(rows, k=size // 10) + [self.choice(rows)] * (size // 5)
        return [tuple(row.values()) for row in self.sample(rows, len(rows))]

    def time(self) -> datetime:
        # Generate timestamps around the daylight saving time gap in the session time zone.
        return datetime(2025, 9, 27, 22) + timedelta(minutes=30 * self.randrange(12))

    def edits(self, table: Table, size: int) -> list[tuple]:
        rows = [
            self.row(table) | {table.key: self.value(table.key) or 1}
            for _ in range(size)
        ]
        edits = [
            (edit_id, self.time(), *row.values())
            for edit_id, row in enumerate(rows + rows[:20])
        ]
        return self.sample(edits + edits[::7], len(edits + edits[::7]))

    def line(self, row: tuple) -> str:
        fields = [
            self.choice(MALFORMED_FIELDS) if self.random() < 0.05 else value
            for value in row
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        line = buffer.getvalue().removesuffix("\r\n").replace("\n", " ")
        pos = self.randrange(len(line))
        malformed = [
            "",
            " ",
            line + ",",
            line[:pos],
            f'{line[:pos]}"{line[pos:]}',
            f"{line[:pos]}\r{line[pos:]}",
        ]
        return self.choice(malformed) if self.random() < 0.2 else line
