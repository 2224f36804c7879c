"""Small input tables with many edge-case values. All data is synthetic."""

from __future__ import annotations

import json
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq

from caseloom.schema import CRITERIA_COLUMNS, LISTING_COLUMNS
from tests.support import at, to_csv_bytes, report_row, to_workbook_bytes

# Datasets 1 to 8 are valid. Each remaining ID covers a specific edge case.
INVALID, ONLY_NULL_IDS, BARE, WITHOUT_ROWS, UNREGISTERED = range(9, 14)

_TERMS = [
    "Ache",
    "ache",
    " Rash\xa0",
    "Fever 39.5",
    "A|B",
    "\N{PILL}",
    "\N{FULLWIDTH TILDE}",
]
_TERMS += ["Élan", "", " ", "Two\nlines", 'Say "no"', "Cut,in two", *"BCDEFG"]
_AGES = ["40"] * 9 + ["216", "-1", " 63 ", "6.5e1", "+.5", "5d", "NaN", "4,5", "", None]
_UNITS = ["year"] * 9 + ["month", " Week\t", "DAY", "decade", None]
_DATES = ["20250115", "20250120", "20250123", "20250131", "20241231", "20240229"] * 2
_DATES += ["20250230", "20250115.0", "\N{IDEOGRAPHIC SPACE}20250301 ", "15821010", None]
_SENTENCES = [
    "There were 1,234 cases, 12,34 or 1,2345 of 07 on 2025-01-15.",
    "The 15\N{NON-BREAKING HYPHEN}day, 15 DAY and 115-day limits, é15-day and 15 days.",
    "A rise of 5.0% and 3.; then -2",
    "No safety signal was established.",
    "No, a safety\xa0signal was established!",
    "\N{PILL}\N{PILL} A new SIGNAL; signalé is not one.",
    "It cannot  be assessed whether Ex+ample (é) 2.5 caused it. Ex+ample (é) 2.5;\nit induced it.",
    "Due to " + "very " * 15 + "Examplol with a rather long name it failed.",
    "Not one two three four five six seven given, an unexpected withdrawal?",
    "We need to fill <the month>.\n\n## Case Index\n",
    "The system organ class is unavailable",
    "",
]


def _random_valid_row(rng: random.Random) -> dict:
    terms = rng.choices(_TERMS, weights=range(len(_TERMS), 0, -1), k=rng.randrange(7))
    outcomes = rng.choices(
        ["fatal", " fatal", "Unknown", "unknown", ""], k=rng.randrange(5)
    )
    return report_row(
        id=rng.choice(["", "7", "07", " 7", "line\nbreak", *map(str, range(100, 160))]),
        serious=rng.choice(["serious", "serious", "not serious", None]),
        expedited=rng.choice(["yes", "no", None]),
        sex=rng.choice(["female"] * 5 + ["male", None]),
        age=rng.choice(_AGES),
        unit=rng.choice(_UNITS),
        country=rng.choice(["norland"] * 9 + ["NA", "unknown", "all", "", None, None]),
        primarysource_reportercountry=rng.choice(["XA", None]),
        date=rng.choice(_DATES),
        terms=",".join(terms) or None,
        outcomes=",".join(outcomes) or None,
        **{
            column: rng.choice(["yes", "no", "no", None]) for column in CRITERIA_COLUMNS
        },
    )


def _random_listing(rng: random.Random) -> list[dict]:
    valid_ids = [1, 1, 1, *range(1, 9)]
    rows = [
        _random_valid_row(rng) | {"dataset_id": rng.choice(valid_ids)}
        for _ in range(500)
    ]
    invalid_values = {
        "safetyreportid": [None],
        "serious": ["serious ", "Serious", ""],
        "patient_patientsex": ["MALE"],
        "seriousnessother": ["1"],
        "receivedate": [
            "2025-01-15",
            "00251123",
            "00000101",
            "",
            "NaN",
            "1e8",
            "2025011d",
        ],
    }
    for column, values in invalid_values.items():
        rows += [
            _random_valid_row(rng) | {"dataset_id": INVALID, column: value}
            for value in values
        ]
    rows.append(report_row(dataset_id=ONLY_NULL_IDS, id=None))
    rows.append({"dataset_id": BARE, "safetyreportid": "1"})
    rows += [_random_valid_row(rng) | {"dataset_id": UNREGISTERED} for _ in range(9)]
    positions = rng.sample(range(-200_000, 900_000), len(rows))
    return [
        row
        | {
            "row_order": position,
            "report_date": rng.choice([None, at(-1), at(), at(3000)]),
        }
        for row, position in zip(rows, positions)
    ]


def _text(rng: random.Random) -> str:
    return rng.choice([" ", "\n", ""]).join(rng.sample(_SENTENCES, rng.randrange(4)))


def _random_inbox(rng: random.Random) -> list[dict]:
    def random_rows() -> list[dict]:
        candidates = [_random_valid_row(rng) for _ in range(rng.randrange(3, 25))]
        return [row for row in candidates if row["safetyreportid"]]

    shuffled_columns = rng.sample(LISTING_COLUMNS, len(LISTING_COLUMNS))
    contents = {f"in/{index}.csv": to_csv_bytes(random_rows()) for index in range(4)}
    contents |= {
        "in/copy of 0.CSV": contents["in/0.csv"],
        "_odd/.a:b [1] {x}*+%41 é.csv": to_csv_bytes(random_rows(), shuffled_columns),
        "in/book.xlsx": to_workbook_bytes(random_rows(), shuffled_columns),
        "in/renamed.XLS": to_workbook_bytes(random_rows(), LISTING_COLUMNS[:13]),
        "in/narrow.csv": to_csv_bytes(random_rows(), LISTING_COLUMNS[2:15]),
        "in/faulty.csv": to_csv_bytes([*random_rows(), report_row(sex="other")]),
        "in/" + "отчёт " * 19 + ".csv": contents["in/1.csv"],
        "in/" + "книга " * 19 + ".xlsx": to_workbook_bytes([report_row()]),
        "in/header.csv": to_csv_bytes([]),
        "in/cut.csv": to_csv_bytes(random_rows()) + b'1,"open',
        "in/cut.xlsx": to_workbook_bytes(random_rows())[:-40],
        "in/notes.txt": to_csv_bytes(random_rows()),
        "in/zero.csv": b"",
        "in/null.xlsx": None,
        "in/folder.csv": None,
    }
    return [
        {
            "file_path": path,
            "is_folder": path == "in/folder.csv",
            "file_bytes": content,
            "landed_at": at(rng.randrange(2)),
        }
        for path, content in contents.items()
    ]
