"""A small edge-case dataset. All of the data, including the malformed CSV, is synthetic."""

import csv
import io
import random
from datetime import date, datetime, time, timedelta

from spendloom.sources.ledger_csv import HEADER
from spendloom.sources.schemas import PURCHASE_COLUMNS
from tests.support import money, make_monthly_txns, make_txn

# The last two labels sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXT = [
    "",
    " ",
    "rent",
    " Rent",
    "Caf\xe9",
    "Cafe\u0301",
    "\uff5e",
    "\U0001f33f",
]
CATEGORIES = [
    "Eating Out",
    "Leisure",
    "Fees, Fines",
    "Rent",
    "Utilities",
    "Subscriptions",
]
METHODS = ["Bank Card"] * 6 + ["Cash", "All", "", None, "\uff5e", "\U0001f33f"]
VENDORS = [
    *(f"Shop {number}" for number in range(8)),
    *EDGE_CASE_TEXT,
    None,
    'The "Quoted", Inc',
    "back\\slash\\",
    "two\nlines",
    "windows\r\nlines\r",
    "\U0001f33f" * 20,
    "#" + "long " * 400,
]

MALFORMED_LINES = [
    None,
    "",
    "   ",
    "\t",
    ",,,,,,",
    ",".join(HEADER),
    "T,2025-01-05,Food,Shop,1.5,Card",
    "T,2025-01-05,Food,Shop,1.5,Card,9,extra",
    'T,2025-01-05,Food,Shop,1.5,Card,"9',
    'T,2025-01-05,Food,"Shop,1.5,Card,9',
    "T,2025-02-29,Food,Shop,1.5,Card,9",
    "T,0000-01-05,Food,Shop,1.5,Card,9",
    "T,2025-1-5,Food,Shop,1.5,Card,9",
    "T, 2025-01-05,Food,Shop,1.5,Card,9",
    "T,2025-01-05T10:00,Food,Shop,1.5,Card,9",
    'T,2025-01-05,"",Shop,1.5,Card,9',
    "T,2025-01-05,,Shop,oops,Card,oops",
    *(
        f"T,2025-01-05,Food,Shop,{amount},Card,9"
        for amount in (
            "",
            "NaN",
            "1e3",
            "+1",
            ".5",
            "5.",
            "1.234",
            " 1",
            "1" * 17,
            "\u0663",
        )
    ),
    "T,2025-01-05,Food,Shop,1.5,Card,tbd",
    "T,2025-01-05,Food,Shop,1.5,Card,9\n",
]
VALID_EDGE_CASE_LINES = [
    ",2024-02-29, ,,-0,,",
    '"T","2025-01-05","Food","a ""b"", c\\","007.5","",""',
    "#T,1500-01-05,Food, Shop\\ ,9999999999999999.99,Card,-1",
    "T,2025-01-05,Food,Shop,1.5,Card,9",
    "T,2025-01-05,Food,Shop,1.5,Card,9",
]


def build_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(5)
    ledger = _generate_random_rows(rng) + _build_boundary_rows()
    ledger += rng.choices(ledger, k=150) + [ledger[0]] * 40
    rng.shuffle(ledger)
    files, lines = _generate_uploads(rng, ledger)
    caps = {1: 900, 2: None, 3: 0, 20: 100, 999: 50}
    plans = [
        (1, "Leisure", 80),
        (1, "leisure", 5),
        (2, "Rent", 0),
        (3, "", 7),
        (999, "Rent", 500),
    ]
    return {
        "spend_ledger": ledger,
        "accounts": [
            {"account_id": account, "monthly_cap": money(cap)}
            for account, cap in caps.items()
        ],
        "budget_plans": [
            {
                "account_id": account,
                "category": category,
                "monthly_budget": money(budget),
            }
            for account, category, budget in plans
        ],
        "ledger_corrections": _generate_corrections(rng, ledger),
        "statement_files": files,
        "statement_lines": lines,
    }


def _generate_random_rows(rng):
    rows = []
    for transaction_id in rng.sample(range(-(10**15), -1), 3000):
        txn_date = date(2023, 9, 1) + timedelta(rng.randrange(820))
        delay_days = rng.choice([0, 0, 0, 1, 2, 7, 8, 45, -3])
        row = make_txn(
            txn_date,
            round(rng.lognormvariate(3, 1), 2) * rng.choice([1] * 20 + [-1, 0]),
            rng.choice(CATEGORIES[:2] * 12 + CATEGORIES * 3 + EDGE_CASE_TEXT),
            account=rng.choice([1, 1, 1, 1, 2, 2, 3, -4, 2**40]),
            budget=rng.choice([60, 60, 60, 120, 0, None, -5]),
            method=rng.choice(METHODS),
            vendor=rng.choice(VENDORS),
            transaction_id=transaction_id,
            posted_at=datetime.combine(
                txn_date + timedelta(delay_days), time(rng.choice([0, 2, 23]), 30)
            ),
        )
        if rng.random() < 0.06:
            row[rng.choice(["txn_date", "category", "amount"])] = None
        rows.append(row)
    return rows


def _build_boundary_rows():
    """Build rows for small accounts that each cover one boundary condition."""
    return [
        make_txn(None, None, None, account=10),
        make_txn("2024-02-29", 0, account=11, budget=None, method=None, vendor=None),
        make_txn("2025-03-03", 5, account=12),
        make_txn("2025-03-03", -5, "Leisure", account=12),
        *(
            make_txn("2025-01-06", 10, text, account=13, vendor=text, method=text)
            for text in EDGE_CASE_TEXT
        ),
        *(make_txn(date(2025, 5, day), 2.7, account=14) for day in range(1, 21)),
        make_txn("2025-05-25", 500, "Leisure", account=14),
        *make_monthly_txns(
            [100, 110, 110.01, 120, None, 130, 131, -20, -10], account=15
        ),
        *make_monthly_txns([0, 40, 0, 40], "Rent", account=16),
        *(
            make_txn("2025-02-01", amount, account=17, vendor=f"Shop {number}")
            for number, amount in enumerate(
                [0.5, 1.5, 2.5, -0.3, -0.5, -1234.5, 1234567.5]
            )
        ),
        *make_monthly_txns([2000, 1999.99], account=18, budget=2000),
        *make_monthly_txns([2000, 1999], account=19, budget=0.01),
        make_txn("2023-12-30", 70, account=20),
        make_txn("2025-01-02", 100, account=20),
        make_txn("2025-06-09", 1, account=21, budget=None, transaction_id=-(2**63)),
        make_txn("2025-06-09", 1, account=21, budget=7),
        make_txn("2025-07-09", 1, account=21, budget=8, transaction_id=2**63 - 1),
        make_txn("2025-07-10", 1, account=21, budget=9, transaction_id=-(2**63) + 1),
        *make_monthly_txns([123456789012.34, 98765432109.87], "Homes", account=22),
        make_txn("2022-07-01", None, account=23),
    ]


def _generate_corrections(rng, ledger):
    existing_ids = [row["transaction_id"] for row in ledger[:60]]
    changes = []
    for change_id in rng.sample(range(1000), 200):
        is_delete, source_row = rng.random() < 0.3, rng.choice(ledger)
        changes.append(
            {
                "change_id": change_id,
                "transaction_id": rng.choice(
                    existing_ids + list(range(10**12, 10**12 + 20))
                ),
                "account_id": source_row["account_id"],
                "changed_at": datetime(2020, 1, rng.randint(1, 3)),
                "is_delete": is_delete,
                **{
                    name: None if is_delete else source_row[name]
                    for name in PURCHASE_COLUMNS
                },
            }
        )
    return changes + changes[:20]


def _to_csv_line(row):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(["TXN-0001", *(row[name] for name in PURCHASE_COLUMNS)])
    return buffer.getvalue().removesuffix("\r\n")


def _generate_uploads(rng, ledger):
    """Generate statement files and their lines.

    Files 2 and 3 tie on upload time, 5 has only a header, 7 has no lines and 8 has no file record.
    """
    file_metadata = {1: (1, 5), 2: (1, 9), 3: (1, 9), 4: (2, 1), 5: (2, 2)}
    file_metadata |= {6: (3, 8), 7: (4, 1), 9: (3, 2)}
    files = [
        {
            "file_id": file_id,
            "account_id": account,
            "file_name": "export.csv",
            "uploaded_at": datetime(2025, 1, day),
        }
        for file_id, (account, day) in file_metadata.items()
    ]
    lines = []
    for file_id in (1, 2, 3, 4, 5, 6, 8, 9):
        body = [
            *map(_to_csv_line, rng.sample(ledger, 40)),
            *MALFORMED_LINES,
            *VALID_EDGE_CASE_LINES,
        ]
        texts = ["\ufeff" + ",".join(HEADER), *([] if file_id == 5 else body)]
        for line_no, text in enumerate(texts, start=1):
            lines.append(
                {
                    "line_id": len(lines),
                    "file_id": file_id,
                    "line_no": line_no,
                    "line_text": text,
                }
            )
    return files, lines
