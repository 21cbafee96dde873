"""Generate small input tables made up mostly of edge cases. All data is synthetic, including the corrupted text."""

import json
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyroll.schemas import INPUT_TABLES
from tests.support import FETCHED_AT, make_arrow_table

# The last two members have the same label, `A (B (C)`, although their parties differ.
MEMBERS = [
    (1, "Ana", "PQZ", "XA"),
    (2, "Ana", "PQZ", "XB"),
    (3, "Ana", "MZQ", None),
    (4, "ana ", "pqz", "XA"),
    (5, None, "LONE", "??"),
    (6, "Zé", None, "XA"),
    (7, "Zé", None, ""),
    (8, "", "", "XA"),
    (9, "Idle", "S/P", "XA"),
    (-4, 'Ｚ "O\'Hara"', "VEREDAL", "XA"),
    (2**40, "🚲", "VEREDAL", "XB"),
    (10, "A (B", "C", "XA"),
    (11, "A", "B (C", "XA"),
]
EXPENSE_MEMBER_IDS = [1] * 6 + [2, 3, 4, 5, 6, 7, 8, -4, 2**40, 10, 11, 99]
LABELS = [f"{name} ({party})" for _, name, party, _ in MEMBERS] + [None]
PARTIES = [party for _, _, party, _ in MEMBERS]
CATEGORIES = ["FUEL"] * 6 + [
    "RENT",
    "RENT",
    "fuel",
    "FUEL ",
    "Outros",
    "",
    None,
    "É",
    "É",
    "a'\\\"\n",
    "🚲",
    "Ｐ",
]
AMOUNTS = ["10.00"] * 6 + [
    "0.01",
    "12.34",
    "99.99",
    "7.50",
    "55.10",
    "0.00",
    "-10.00",
    "-0.50",
    None,
] * 4
OUTLIER_AMOUNTS = ["700.00", "2500.00", "40000.00"]
SHARED_CODES = ["0", "None", None, "", "7", "007", "TK7", "tk7", "TK7 "]
BAD_RESPONSES = [
    (404, '{"dados": [{"id": 1, "nome": "Unseen", "dataDocumento": "2030-01-01"}]}'),
    (429, "Slow down"),
    (None, None),
    (200, None),
    (200, ""),
    (200, " \r\n\t"),
    (200, '{"dados": [{"id'),
    (200, '{"dados": [{}]} <html>'),
    (200, "{'dados': [{}]}"),
    (200, '{"dados": {}}'),
    (200, '{"dados": null}'),
    (200, '{"Dados": [{}], "other": {"dados": [{}]}}'),
    (200, '[{"dados": [{}]}]'),
    (200, "null"),
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "2025-02-30",
    "2025-1-5",
    "01/02/2025",
    20250101,
    "2025-03-01T23:30:00-03:00",
]
EDGE_CASE_AMOUNTS = [
    None,
    "",
    "1.234,56",
    "1e3",
    "-12.50",
    0.005,
    -2.675,
    1e20,
    True,
    {"a": 1},
    "12345678901234567",
]
EXTREME_KEYS = {
    "run_id": {1: -(2**63), 2: 0, 3: -5, 4: 2**63 - 1, 7: 2**63 - 1},
    "member_id": {2: -(2**63), 3: 2**63 - 1, 10: 0},
    "pos": {0: -(2**31), 1: -1, 6: 2**31 - 1},
}
EXTREME_VALUES = {
    "expense_date": [
        "0001-01-01",
        "0999-03-03",
        "1582-10-10",
        "1969-12-31",
        "9999-12-31",
    ],
    "amount": ["9999999999999999.99"] * 3 + ["-9999999999999999.99"],
    "fetched_at": [FETCHED_AT.replace(year=year) for year in (1500, 1969, 9999)],
}


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, edge_cases: list, default, probability: float = 0.1):
        return self.pick(edge_cases) if self.random.random() < probability else default

    def day(self, start_date: date, num_days: int) -> date:
        return start_date + timedelta(days=self.random.randrange(num_days))

    def amount(self) -> str | None:
        return self.rarely(OUTLIER_AMOUNTS, self.pick(AMOUNTS), 0.03)

    def code(self) -> str | None:
        return self.rarely(SHARED_CODES, str(self.random.randrange(1300, 2600)))

    def fetched_at(self, run_id: int):
        return FETCHED_AT + timedelta(
            days=10 * run_id - 40, microseconds=self.random.randrange(86_400_000_000)
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        return self.random.sample(rows, len(rows))

    def expenses(self) -> list:
        doc_codes = [*map(str, range(1000, 1400)), "7", "TK7", ""]
        dates = [self.day(date(2023, 1, 1), 730) for _ in range(40)] + [
            date(2002, 5, 14),
            date(2024, 2, 29),
        ]
        rows = [
            (
                doc_code,
                self.pick(EXPENSE_MEMBER_IDS),
                self.pick(dates),
                self.amount(),
                self.pick(CATEGORIES),
            )
            for doc_code in doc_codes
        ]
        return [
            *rows,
            ("far", 3, date(2042, 3, 11), "1.00", "FUEL"),
            ("refund", 4, dates[0], "-90000.00", "RENT"),
        ]

    def feed(self, records_per_run: int, make_values) -> list:
        positions = [
            (run_id, *divmod(index, 7))
            for run_id in (2, 3, 7)
            for index in range(records_per_run)
        ]
        member_ids = EXPENSE_MEMBER_IDS + [100, 101]
        return self.with_copies(
            [
                (
                    self.pick(member_ids),
                    run_id,
                    page + 1,
                    pos,
                    self.fetched_at(run_id),
                    *make_values(run_id),
                )
                for run_id, page, pos in positions
            ]
        )

    def sent_day(self, run_id: int) -> date:
        return self.day(date(2024, 11, 15) + timedelta(days=10 * run_id), 60)

    def without_some_keys(self, record: dict):
        partial_record = {
            key: value for key, value in record.items() if self.random.random() > 0.04
        }
        return self.rarely(
            [None, 5, "text", [record]], {"nested": record, **partial_record}, 0.02
        )

    def expense_record(self, run_id: int):
        doc_code = self.code()
        return self.without_some_keys(
            {
                "dataDocumento": self.rarely(
                    EDGE_CASE_DATES, f"{self.sent_day(run_id)}T00:00:00"
                ),
                "valorDocumento": self.rarely(
                    EDGE_CASE_AMOUNTS, self.random.randrange(-500, 99999) / 100
                ),
                "tipoDespesa": self.pick(CATEGORIES),
                "codDocumento": self.rarely([7, 2**62, 1399, 2000], doc_code),
            }
        )

    def roster_record(self, _run_id: int):
        member_id = self.rarely(
            [None, "1", 1.5, 2.0, True], self.pick([*EXPENSE_MEMBER_IDS, 100])
        )
        _, name, party, state = self.pick(MEMBERS)
        return self.without_some_keys(
            {"id": member_id, "nome": name, "siglaPartido": party, "siglaUf": state}
        )

    def pages(self, owner_ids: list[int], make_record) -> list:
        rows = []
        for run_id in (1, 2, 4):
            for owner_id in self.random.sample(owner_ids, len(owner_ids) - 1):
                last_page = self.random.randint(2, 5)
                for page in range(
                    self.rarely([-1, 0, 2], 1), last_page + self.rarely([0], 1)
                ):
                    records = [
                        make_record(run_id)
                        for _ in range(
                            0 if page == last_page else self.random.randint(1, 4)
                        )
                    ]
                    response_body = json.dumps(
                        {"dados": records}, indent=self.pick([None, 1])
                    )
                    status, response_body = self.rarely(
                        BAD_RESPONSES, (200, response_body), 0.15
                    )
                    rows.append(
                        (
                            owner_id,
                            run_id,
                            page,
                            self.fetched_at(run_id),
                            status,
                            response_body,
                            None if status else "timed out",
                        )
                    )
        return self.with_copies(rows)

    def requests(self) -> list:
        month_bounds = [None] * 4 + [
            "2023-01",
            "2023-07",
            "2024-02",
            "2024-12",
            "2019-06",
            "2024",
            "2024-13",
            "",
        ]
        return [
            (
                request_id,
                self.pick(month_bounds),
                self.pick(month_bounds),
                self.rarely(
                    [None],
                    self.random.choices(PARTIES, k=self.random.randrange(8)),
                    0.5,
                ),
                self.random.choices(LABELS, k=self.random.randrange(8)),
            )
            for request_id in range(40)
        ]


def _inject_boundary_values(columns: list[str], row: tuple) -> tuple:
    """Replace some values with boundary values for their types. Duplicate rows remain identical."""
    rng = random.Random(repr(row))

    def replace_value(column: str, value):
        if column in EXTREME_KEYS:
            return EXTREME_KEYS[column].get(value, value)
        return (
            rng.choice(EXTREME_VALUES[column])
            if column in EXTREME_VALUES and rng.random() < 0.05
            else value
        )

    return tuple(map(replace_value, columns, row))


def write_edge_case_tables(folder: Path, seed: int = 1, extreme: bool = False) -> None:
    generator = _EdgeCaseGenerator(seed)

    def make_expense_values(run_id: int) -> tuple:
        return (
            generator.rarely([None], generator.sent_day(run_id)),
            generator.amount(),
            generator.pick(CATEGORIES),
            generator.code(),
        )

    tables = {
        "members": MEMBERS,
        "expenses": generator.expenses(),
        "roster_pages": generator.pages([1, 2, 3, 4, 5], generator.roster_record),
        "expense_pages": generator.pages(
            sorted({*EXPENSE_MEMBER_IDS, 100, 101}), generator.expense_record
        ),
        "member_feed": generator.feed(14, lambda run_id: generator.pick(MEMBERS)[1:]),
        "expense_feed": generator.feed(80, make_expense_values),
        "report_requests": generator.requests(),
    }
    for name, rows in tables.items():
        if extreme:
            rows = [
                _inject_boundary_values(INPUT_TABLES[name].names, row) for row in rows
            ]
        pq.write_table(
            make_arrow_table(INPUT_TABLES[name], rows), folder / f"{name}.parquet"
        )
