"""Small versions of the standard tables with nulls, infinities, skew, cycles and edge-case strings.

All people, notes and malformed values are synthetic test data.
"""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rosterlens.operators.cleaning import FIELD_TYPES
from rosterlens.sources import schemas
from tests.support import INF, NAN, utc

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The first label of each field accounts for over a third of the rows.
LABELS = {
    "department": ["Sales"] * 5
    + ["HR", "sales ", "", "R&D.`x`", "Ünit", "Ａ", "😀", None],
    "level": ["Mid"] * 4 + ["Junior", "Senior", "VP", "mid", "", None],
    "gender": ["Male"] * 4 + ["Female"] * 3 + ["Non-binary", "male", " ", None],
    "tool": ["keep"] * 3 + ["Keep", "", "stay"],
}
BAD_NUMBERS = [
    "",
    " ",
    "n/a",
    "NaN",
    "inf",
    "3,5",
    "$6",
    "1e999",
    "5d",
    "0x1F",
    "٣",
    ".",
    "4\n",
]
EDGE_CASE_NUMBERS = [" 4 ", "+2", "-1", "3.", ".5", "6.1000e+04", "0", "11"]
BAD_DATES = [
    "",
    "2023-02-30",
    "17/05/2019",
    "44197",
    "2020-1-5",
    "2020-01-05 24:00:00",
    "2020-01",
]
EDGE_CASE_DATES = [
    " 2020-02-29 ",
    "2024-03-10T02:30:00",
    "1899-12-31 23:59:59",
    "2031-07-01",
]
FLAGS = ["True", "true", " Y ", "1", "t", "False", "NO", "0", "on leave", "", None]
NOTES = [
    None,
    "",
    " padded ",
    'a "quoted" word, and a comma',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\n",
    '""',
    "#hash",
    "null",
    "\ttab\x00nul",
    "naïve 日本語 😀",
    "long " * 6000,
]


def write_rows(path: Path, schema: schemas.Schema, rows: list[dict]) -> None:
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_edge_case_tables(output_dir: Path, size: int = 400, seed: int = 1) -> None:
    generator = _RowGenerator(size, seed)
    unique_key_schemas = {
        "employees": schemas.EMPLOYEES,
        "talent_profiles": schemas.TALENT_PROFILES,
        "pay_records": schemas.PAY_RECORDS,
        "attrition_cases": schemas.ATTRITION_CASES,
        "score_log": schemas.SCORE_LOG,
    }
    for name, schema in unique_key_schemas.items():
        keys = generator.random.sample(generator.ids, size)
        rows = [{**generator.row(schema), next(iter(schema)): key} for key in keys]
        write_rows(output_dir / f"{name}.parquet", schema, rows)

    duplicate_key_schemas = {
        "employee_export": schemas.EMPLOYEE_EXPORT,
        "manager_history": schemas.MANAGER_HISTORY,
    }
    for name, schema in duplicate_key_schemas.items():
        timestamps = [
            utc(2024, 10, 1) + timedelta(seconds=1000.000001 * i) for i in range(size)
        ]
        rows = [
            {**generator.row(schema), "exported_at": timestamp}
            for timestamp in timestamps
        ]
        rows += rows[:1] * (size // 2) + rows[: size // 10]
        generator.random.shuffle(rows)
        write_rows(output_dir / f"{name}.parquet", schema, rows)

    allowed = {
        "department": ["Sales", "HR"],
        "level": ["Mid", "VP"],
        "gender": ["Male", "Female"],
    }
    rows = [
        {"field_name": field, "label": label}
        for field in allowed
        for label in allowed[field]
    ]
    write_rows(
        output_dir / "category_lists.parquet",
        {"field_name": "string", "label": "string"},
        rows,
    )


class _RowGenerator:
    def __init__(self, size: int, seed: int):
        self.random = random.Random(seed)
        self.ids = [*range(-5, size // 2), *range(2**63 - size // 2 - 20, 2**63)]

    def row(self, schema: schemas.Schema) -> dict:
        return {
            name: self._value(name.removeprefix("job_"), dtype)
            for name, dtype in schema.items()
        }

    def _value(self, name: str, dtype: str):
        choice = self.random.choice
        match dtype:
            case "string":
                return self._text(name)
            case "bigint" if name == "entity_id":
                return choice([7, 7, 8, None, self.random.randrange(60)])
            case "bigint":
                skewed_id = choice([3, choice(self.ids), choice(self.ids)])
                return (
                    self._mostly(skewed_id, [None])
                    if name == "manager_id"
                    else skewed_id
                )
            case "double":
                return self._mostly(
                    self._number(name), [None, None, NAN, INF, -INF, 0.0, -2.0]
                )
            case "timestamp" if name in ("recorded_at", "scored_at"):
                return self._instant()
            case "timestamp":
                return self._mostly(
                    self._instant(), [None, utc(1969, 12, 31, 23), utc(2025, 1, 1)]
                )
            case "boolean":
                return choice([True, True, True, False, False, None])
            case _:
                return self._mostly(choice([0, 0, 1]), [None, None, 2, -1])

    def _text(self, name: str) -> str | None:
        match FIELD_TYPES.get(name):
            case "double":
                return self._mostly(
                    f"{self._number(name):g}", [None, *BAD_NUMBERS, *EDGE_CASE_NUMBERS]
                )
            case "timestamp":
                return self._mostly(
                    f"{self._instant():%Y-%m-%d}", [None, *BAD_DATES, *EDGE_CASE_DATES]
                )
            case "boolean":
                return self.random.choice(FLAGS)
            case _:
                return self.random.choice(LABELS.get(name, NOTES))

    def _number(self, name: str) -> float:
        rng = self.random
        if name == "salary":
            return rng.choice(
                [60_000.0, 70_000 + rng.random(), rng.lognormvariate(11, 0.6)]
            )
        if name == "probability":
            return rng.choice([0.5, round(rng.random(), 1), rng.uniform(-0.2, 1.2)])
        if "rating" in name:
            return rng.randint(2, 10) / 2
        return rng.randint(0, 100 if "months" in name else 22) / 2

    def _instant(self):
        days = self.random.randint(-900, 800)
        hours = self.random.choice([0, 0, 5, 23])
        return utc(2023, 1, 1) + timedelta(
            days=self.random.choice([0, days, days]), hours=hours
        )

    def _mostly(self, typical_value, edge_cases: list):
        return (
            self.random.choice(edge_cases)
            if self.random.random() < 0.12
            else typical_value
        )
