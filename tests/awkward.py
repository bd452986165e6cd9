"""Small synthetic tables covering the edge cases their schemas allow.

The data is skewed: one ticker, disclosure key, risk, grid and file each account for at least a
third of their table. It includes nulls, ties, duplicates, orphaned foreign keys, out-of-range
values, special characters and deliberately malformed CSV files. Amounts are multiples of 1/8,
so sums are exact in any order.
"""

import random
from datetime import UTC, datetime, timedelta

from scopeline import tables
from scopeline.analytics.grids import STAGES
from tests.support import append_parquet_file

_COMPANIES = [
    "HOT",
    "hot",
    "LONGTICKER",
    "É1",
    "𝒜b",
    "ﬀ",
    *(f"T{number}" for number in range(22)),
]
_TEXTS = [
    None,
    "",
    " padded ",
    'say "when"',
    "a, b",
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
    "back\\slash\\",
    "#1",
    "Żółć 🌱",
]
_ASSURANCE = [
    None,
    "",
    "  ",
    "Third-party",
    " third-PARTY ",
    "Third-party",
    "Management estimate",
    "Synthesized",
    "so-so",
]
_RISK_TYPES = [
    "env",
    "carbon",
    "social",
    "gov",
    "op",
    " Environmental",
    "GOVERNANCE",
    "",
    "socİal",
]
_YEARS = [0, 2014, 2015, 2019, 2020, 2020, 2021, 2022, 2023, 2023, 2024, 2024, 2024]
_FIGURES_IN_TEXT = [
    *(
        None,
        "",
        "none",
        "−17%",
        "5–9%",
        "12.5 % or 3.25%",
        "7.% off",
        "€4M",
        "$5m",
        "$5 M",
        "$.5M",
        "١٢%",
    ),
    *("$750K", "$3-8M and $1B", "$1.5–2.5B", "$4—6M", "$2-M or $9K"),
]
_NUMBERS = [
    "",
    '""',
    " 7 ",
    "+2",
    '"3"',
    "007",
    "2.",
    ".5",
    "1e2",
    "-0.0",
    "1e999",
    "NaN",
    '"1,204"',
    "1d",
    "0x1F",
    " ",
]
_NUMBERS += ["2147483648", "٣", "\t2", "2 "]
_FIELDS = [
    "plain",
    "",
    '""',
    '"a, b"',
    '"say ""when"""',
    '""""',
    " padded ",
    "Żółć",
    "x\u0085y",
    "back\\",
]
_MALFORMED_FIELDS = ['"open', 'in"side', '"a"b', ' "late"', "one,more"]


def write_edge_case_tables(data_dir, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def random_ticker():
        return (
            "HOT"
            if rng.random() < 0.35
            else choice([*_COMPANIES[:-2], None, "", " HOT", "GHOST"])
        )

    def random_score():
        return choice(
            [None, -1.0, 120.0, *[float(points) for points in range(50, 90, 5)] * 3]
        )

    def random_rating():
        return choice([None, -1, 0, 1, 3, 3, 4, 4, 5, 5, 5, 5, 6])

    def random_stage():
        return choice([*STAGES[:3], *STAGES[:3], "dose making", "Ünloading"])

    def make_company(ticker):
        location = (
            choice(_TEXTS),
            choice(["AA", "AA", "AA", "BB", None]),
            choice(["01", "01", "01", "1", None]),
        )
        size = (
            choice([None, -1.0, 0.0, *[0.5, 2.0, 4.0] * 4]),
            choice([None, 0, 10, 250]),
        )
        return (
            ticker,
            choice(_TEXTS[1:]),
            *location,
            choice([None, 0, 1, 1, 2]),
            *size,
            choice([None, 0, 1, -1]),
        )

    def make_pillar_score():
        source = choice([None, "north", "North", "south"])
        return (
            random_ticker(),
            choice(_YEARS[4:]),
            random_score(),
            random_score(),
            random_score(),
            random_score(),
            source,
            choice(_ASSURANCE),
        )

    def make_emission():
        amount = choice(
            [0.0, 0.0, -0.125, 4000.0, *[eighths / 8 for eighths in range(1, 40)]]
        )
        provenance = (choice([None, "plain"]), choice([None, 0, 1, 2]))
        return (
            random_ticker(),
            choice(_YEARS),
            choice([0, 4, *[1, 2, 3] * 7]),
            amount,
            *provenance,
        )

    def make_audit():
        counts = [choice([None, 0, 4, 10]) for _ in range(3)]
        return (
            random_ticker(),
            choice(_YEARS[4:]),
            choice([None, -1.0, 0.5, 70.0, 80.0, 90.0, 101.0]),
            *counts,
        )

    def make_risk():
        risk_type = choice(_RISK_TYPES)
        narrative = (
            "Oily runoff."
            if risk_type == "env" and rng.random() < 0.7
            else choice(_TEXTS)
        )
        return (
            random_ticker(),
            choice(_YEARS[5:]),
            random_stage(),
            risk_type,
            random_rating(),
            random_rating(),
            choice([None, 0, 8, 30]),
            narrative,
        )

    def make_opportunity():
        risk_id = 1 if rng.random() < 0.35 else choice([None, 9999, *range(1, 120)])
        value_fields = (
            choice([None, "High", "high", "Low"]),
            choice([None, -2.5, 0.0, 1.0, 1.0, 7.5]),
            choice([None, 0.0, 12.0]),
        )
        plan_fields = (
            choice([None, "TCFD", ""]),
            choice(_TEXTS),
            choice([None, "Legal", ""]),
        )
        return (
            random_ticker(),
            risk_id,
            choice(_TEXTS[1:]),
            *value_fields,
            *plan_fields,
        )

    def make_register_entry():
        return (
            choice(_TEXTS),
            choice([None, "Physical"]),
            choice(_TEXTS),
            choice(_FIGURES_IN_TEXT),
            choice(_TEXTS),
        )

    def generate_rows_with_ids(make_row, count, initial_rows=()):
        rows = [*initial_rows, *(make_row() for _ in range(count))]
        return [(row_id, *row) for row_id, row in enumerate(rows + rows[1:6], start=1)]

    cell_keys = [
        (stage, risk_type)
        for stage in (*STAGES, "Ünloading", None)
        for risk_type in (*_RISK_TYPES, None)
    ]
    grids = {
        1: cell_keys,
        2: cell_keys[:3] * 2,
        3: [(None, "env")] * 2,
        **{n: rng.sample(cell_keys, 12) for n in (4, 5, 6)},
    }
    table_rows = [
        (tables.COMPANY, [make_company(ticker) for ticker in _COMPANIES]),
        (tables.PILLAR_SCORE, generate_rows_with_ids(make_pillar_score, 200)),
        (tables.SCOPE_EMISSIONS, generate_rows_with_ids(make_emission, 800)),
        (tables.SUPPLIER_AUDIT, generate_rows_with_ids(make_audit, 160)),
        (
            tables.RISK_MATRIX,
            generate_rows_with_ids(
                make_risk,
                500,
                [("HOT", 2024, STAGES[0], "env", 5, 5, 9, "much discussed")],
            ),
        ),
        (tables.OPPORTUNITY, generate_rows_with_ids(make_opportunity, 150)),
        (
            tables.SASB_WEIGHTS,
            [("G", 0.25, None), ("E", 0.4, ""), ("S", 0.35, None), ("e", 9.0, None)],
        ),
        (
            tables.RISK_CELLS,
            [
                (
                    grid_id,
                    100 - index,
                    *cell_key,
                    random_rating(),
                    random_rating(),
                    choice(_TEXTS),
                )
                for grid_id, cells in grids.items()
                for index, cell_key in enumerate(cells)
            ],
        ),
        (tables.RISK_REGISTER, generate_rows_with_ids(make_register_entry, 80)),
        (tables.DISCLOSURE_FEED, _generate_disclosures(rng)),
        (
            tables.UNIT_FACTOR,
            [
                ("Mt", 1.0),
                ("MT", 0.125),
                ("t CO₂e", 0.5),
                ("none", 0.0),
                ("minus", -1.0),
            ],
        ),
        (tables.CSV_LINE, _generate_csv_lines(rng, tables.BATCH_TABLES)),
        (
            tables.LINKED_CSV_LINE,
            _generate_csv_lines(
                rng, [table.with_own_ids() for table in tables.FACT_TABLES[-2:]]
            ),
        ),
    ]
    for table, rows in table_rows:
        rng.shuffle(rows)
        append_parquet_file(data_dir, table, rows[::2])
        append_parquet_file(data_dir, table, rows[1::2])
    return str(data_dir)


def _generate_disclosures(rng: random.Random) -> list[tuple]:
    choice = rng.choice
    quarter_start = datetime(2023, 4, 1, tzinfo=UTC)
    rows = []
    for disclosure_id in rng.sample(range(1000), 300):
        key = (
            choice(["A", "A", "a", None]),
            choice([1, 1, 2, 2, None]),
            choice([None, 2014, *[2015, 2030] * 3]),
        )
        key = (
            ("HOT", 1, 2022, 3)
            if rng.random() < 0.35
            else (*key, choice([None, 4, *[1, 2, 3] * 3]))
        )
        amount_and_unit = (
            choice([None, 0.0, -1.0, *[8.0, 8.25, 64.0] * 2]),
            choice([None, "mt", "none", "minus", *["Mt", " MT "] * 4]),
        )
        filed_at = quarter_start + timedelta(
            days=choice([0, 0, 1, 91, 500]), microseconds=choice([-1, 0])
        )
        received_at = filed_at + timedelta(
            days=choice([0, 0, 1, 120]), microseconds=choice([0, 1])
        )
        rows.append(
            (
                disclosure_id,
                choice("pqP"),
                *key,
                *amount_and_unit,
                choice(_ASSURANCE),
                rng.random() < 0.15,
                filed_at,
                received_at,
            )
        )
    return rows + rows[:1] * 150 + rows[1:20]


def _generate_csv_lines(rng: random.Random, target_tables) -> list[tuple]:
    choice = rng.choice

    def random_field(table, column):
        if rng.random() < 0.01:
            return choice(_MALFORMED_FIELDS)
        if column == "ticker":
            return choice([*_COMPANIES[:12], "HOT", "HOT", '"HOT"', "NEW", ""])
        if table.columns.get(column, "string") == "string":
            return choice(_FIELDS)
        values_by_column = {
            "reporting_year": [2014, 2023, 2024, 2024, 2025, 2025],
            "scope": [1, 2, 3, 1, 2, 3, 4],
        }
        values_by_column |= {
            "risk_id": [7] * 30 + [2**63, *range(2**40, 2**40 + 60)],
            "opp_id": [2**63 - 1, *range(-9, 200)],
        }
        return (
            choice(_NUMBERS)
            if rng.random() < 0.08
            else str(choice(values_by_column.get(column, [0, 1, 2, 5])))
        )

    files = []
    for table in target_tables:
        columns = table.content
        layouts = [
            (columns, 90),
            (rng.sample(columns, len(columns)), 30),
            (columns[:-1], 20),
            (columns[2:], 3),
            (columns, 0),
        ]
        layouts += [
            ([*columns, extra], 2)
            for extra in ("remarks", columns[0], table.key, "", " ticker")
        ]
        for file_index, (layout, num_rows) in enumerate(
            [*layouts, *[(columns, 2)] * 4]
        ):
            header = ",".join(
                f'"{column}"' if file_index == 1 else column for column in layout
            )
            header = {10: None, 11: "", 12: f'"{header}', 13: f"\ufeff{header}"}.get(
                file_index, header
            )
            records = [
                ",".join(random_field(table, column) for column in layout)
                for _ in range(num_rows)
            ]
            files.append(
                (
                    table.name,
                    [header, *records, *([None, "", " ", header] if num_rows else [])],
                )
            )
    for num_rows in (40, 5, 0):
        ratings = [*"12345" * 4, "70000", *_NUMBERS]
        cells = [
            [
                choice(_FIELDS[:3]),
                "Carbon",
                choice(ratings),
                choice(ratings),
                "stale",
                choice(_FIELDS),
            ]
            for _ in range(num_rows)
        ]
        files.append(
            (
                "risk_cells",
                [
                    choice([None, "header"]),
                    *(",".join(cell[: choice([4, 6, 6, 6])]) for cell in cells),
                ],
            )
        )
    files.append(("unheard_of", ["a,b", "1,2"]))

    rows = []
    for file_id, (dataset, lines) in zip(
        rng.sample(range(500), len(files)), files, strict=True
    ):
        # Line numbers have gaps, and supplier audit file ids do not fit in 32 bits.
        file_id += 2**40 if dataset == "supplier_audit" else 0
        rows += [
            (file_id, dataset, 1 + index + index // 7, line)
            for index, line in enumerate(lines)
        ]
    return [*rows, (777, "scope_emissions", 5, "HOT,2024,1,1,no header at all,1")]
