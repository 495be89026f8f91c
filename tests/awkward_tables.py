"""Small versions of the bank's tables, filled with the edge cases their data contracts allow.

All names, notes and malformed CSV lines here are synthetic test data.
"""

import random
from dataclasses import asdict
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from stayward.operators.economics import BASELINE, Scenario
from stayward.roles import BANK, BANK_CSV_HEADERS

NAN = float("nan")
REGIONS = [
    "North",
    "North",
    "North",
    "north",
    " North",
    "",
    None,
    "Île",
    "I\u0302le",
    "\uff21",
    "\U0001f30d",
]
NOTES = [
    None,
    "",
    " padded ",
    'a "quoted", word',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "windows\r\nlines",
    "carriage\rreturn",
    "\r",
    "\n",
    "\ttab",
    "NA",
    "null",
    "#comment",
    "\ufeffmark",
    "nul\x00byte",
    "\U0001f600" * 3000,
]


def _generate_features(rng: random.Random) -> dict:
    return {
        "credit_score": rng.choice([None, 0, 600, rng.randrange(350, 851)]),
        "geography": rng.choice(REGIONS),
        "gender": rng.choice(["F", "M", None]),
        "age": rng.choice(
            [None, -5, 125, rng.randrange(18, 90), rng.randrange(18, 90)]
        ),
        "tenure": rng.randrange(11),
        "balance": rng.choice(
            [None, NAN, 0.0, -0.0, 0.3, -12.5, 3e7, round(rng.uniform(0, 2e5), 2)]
        ),
        "num_of_products": rng.choice([None, 1, 1, 2, 4]),
        "has_cr_card": rng.choice([None, 0, 1]),
        "is_active_member": rng.choice([None, 0, 1]),
        "estimated_salary": rng.choice([None, NAN, 0.1]),
    }


def _generate_customers(rng: random.Random) -> list[dict]:
    """Generate customers whose tenure and gender are always null and whose salary is constant when present."""
    return [
        {
            "row_num": 1000 - 3 * i,
            "customer_id": i // 2,
            "exited": rng.choice([0, 0, 0, 0, 1, 1, None, 2, -1]),
            **_generate_features(rng),
            "tenure": None,
            "gender": None,
        }
        for i in range(400)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    """Generate snapshots with key skew (customer 0 has a third of the rows), tied timestamps and duplicate rows."""
    rows = []
    for i in range(500):
        ts = datetime(2025, 1, 1) + timedelta(
            days=10 * rng.randrange(20), microseconds=rng.choice([0, 0, -1, 1])
        )
        rows.append(
            {
                "snapshot_id": i,
                "customer_id": rng.choice([0, 0, None, *[rng.randrange(1, 60)] * 3]),
                "snapshot_at": ts,
                "sent_at": ts,
                "branch_code": rng.choice(["A", "a", "", None]),
                "surname": rng.choice(NOTES),
                "crm_note": rng.choice(NOTES),
                **_generate_features(rng),
            }
        )
    return rows + rows[:20] + [rows[7]] * 50


def _generate_exits(rng: random.Random) -> list[dict]:
    """Generate exits on boundary dates: exactly at snapshot timestamps and exactly 90 days after them."""
    dates = [
        None,
        *[datetime(2025, 1, 1) + timedelta(days=10 * step) for step in range(30)],
    ]
    return [
        {
            "customer_id": rng.choice([0, rng.randrange(70)]),
            "exited_at": rng.choice(dates),
            "sent_at": dates[-1],
        }
        for _ in range(70)
    ]


def _generate_crm_scores(rng: random.Random) -> list[dict]:
    return [
        {
            "customer_id": 2 * i - 40,
            "branch_code": rng.choice(
                ["A", "A", "a", "", None, "a/b=%é", f"rare{i % 9}"]
            ),
            "geography": rng.choice(REGIONS),
            "churn_proba": rng.choice(
                [None, NAN, -0.1, 1.5, 0.0, 0.125, 0.5, 0.9, 0.9, 0.9, rng.random()]
            ),
            "scored_at": rng.choice(
                [
                    None,
                    datetime(2025, 1, 1) + timedelta(days=10 * rng.randrange(10, 22)),
                ]
            ),
        }
        for i in range(600)
    ]


def _generate_holdout_scores(rng: random.Random) -> list[dict]:
    """Generate scores where three models tie on validation and others have a single label, row or split."""
    grid_thresholds = [i * ((0.95 - 0.05) / 180) + 0.05 for i in (0, 45, 90, 180)]
    edge_case_scores = [
        None,
        NAN,
        -0.2,
        1.2,
        0.0,
        -0.0,
        1.0,
        0.5,
        0.275,
        *grid_thresholds,
    ]
    rows = []
    for _ in range(250):
        score = rng.choice([rng.random(), rng.choice(edge_case_scores)])
        label = rng.choice([None, 3, *[int(rng.random() < (score or 0))] * 8])
        split = rng.choice(["valid", "valid", "test", "test", "Valid"])
        rows += [
            (model, split, label, score)
            for model in ("another", "hgb", "random_forest")
        ]
    rows += [
        ("logreg", "valid", 0, 0.3),
        ("logreg", "test", 1, 0.3),
        ("", "valid", 1, 0.99),
        ("late", "test", 0, 0.01),
    ]
    rows += [("flat", "valid", i % 2, 0.4) for i in range(9)]
    return [
        dict(
            zip(("model_name", "split_name", "y_true", "y_prob"), row, strict=True),
            score_id=len(rows) - i,
            customer_id=i // 2,
            geography=rng.choice(REGIONS),
            gender=rng.choice(["F", None]),
        )
        for i, row in enumerate(rows)
    ]


def _build_saved_models() -> list[dict]:
    """Build three models, two of which tie on the latest ``saved_at``.

    The active model has a null threshold and no category term for its geography fill value.
    """
    terms = [
        {
            "feature": name,
            "fill": 1.0,
            "center": 2.0,
            "spread": 1.5 + 20 * i,
            "coef": (-1) ** i * 0.01 * (i % 4),
        }
        for i, name in enumerate(BANK.numeric)
    ]
    categories = [
        {"feature": "geography", "category": "", "coef": 0.7},
        {"feature": "geography", "category": "\U0001f30d", "coef": -0.4},
        {"feature": "geography", "category": "Île", "coef": 0.2},
        {"feature": "gender", "category": "North", "coef": 5.0},
    ]
    defaults = {
        "geography_fill": "North",
        "gender_fill": "F",
        "numeric_terms": terms,
        "category_terms": categories,
    }
    return [
        {
            **defaults,
            "model_name": "b",
            "saved_at": datetime(2024, 5, 1),
            "threshold": None,
            "intercept": 0.01,
        },
        {
            **defaults,
            "model_name": "a",
            "saved_at": datetime(2024, 5, 1),
            "threshold": 0.0,
            "intercept": 900.0,
        },
        {
            **defaults,
            "model_name": "z",
            "saved_at": datetime(2023, 1, 1),
            "threshold": 0.3,
            "intercept": -0.8,
            "category_terms": [],
        },
    ]


def build_csv_files() -> dict[str, list[str | None]]:
    """Return the lines of each CSV file, keyed by file name. ``None`` represents a missing header line."""
    header = ",".join(BANK_CSV_HEADERS.values())
    valid_row = "1,15,Ash,600,North,F,40,3,10.5,1,1,0,5e4,1"
    ages = [" 42 ", "+3", ".5", "5.", "4.85E-2"]
    ages += ["1e999", "inf", "NaN", "0x1A", "4d", "\u0664", '"4,2"', " ", "\t4", "."]
    ids = [
        "007",
        "9223372036854775807",
        "9223372036854775808",
        "-4",
        "4.0",
        " 4",
        '""',
        "N/A",
    ]
    names = [
        '"O""Neil, Jr."',
        '""""',
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        "\ufeffAsh",
        "a\u2028b",
    ]
    names.append('"' + 'x"",' * 9000 + '"')
    return {
        "plain.csv": [
            header,
            valid_row,
            valid_row,
            "",
            " ",
            header,
            valid_row + ",",
            "1,15,Ash,600",
            ",,,,,,,,,,,,,0",
            *[valid_row.replace(",40,", f",{age},") for age in ages],
            *[valid_row.replace(",15,", f",{customer_id},") for customer_id in ids],
            *[valid_row.replace("Ash", name) for name in names],
            *[
                valid_row[:-1] + label
                for label in ("0.0", "1e0", "-0", "2", "0.9", "", "yes")
            ],
        ],
        "reversed.csv": [
            ",".join(reversed(line.split(","))) for line in (header, valid_row)
        ],
        "quoted.csv": [
            '\ufeff"' + header.replace(",", '","') + '"',
            '"' + valid_row.replace(",", '","') + '"',
        ],
        "extra é+.csv": [
            header + ",Age,age,,a.b`c,churn_proba",
            valid_row + ",old,7,blank,odd,0.1",
        ],
        "header only.csv": [header],
        "features only.csv": [
            header.split(",", 3)[3].removesuffix(",Exited"),
            valid_row.split(",", 3)[3][:-2],
        ],
        "lower.csv": [header.lower(), valid_row],
        "no header.csv": [None, valid_row],
        "empty header.csv": ["", valid_row],
        "mark only.csv": ["\ufeff", valid_row],
        "broken header.csv": ['"' + header, valid_row],
    }


def _generate_tpch_tables(rng: random.Random) -> dict[str, list[dict]]:
    dates = [None, datetime(2000, 7, 31, 23, 59), datetime(2000, 8, 1)]
    return {
        "region": [{"r_regionkey": 0, "r_name": "EAST"}],
        "nation": [
            {"n_nationkey": key, "n_name": f"N{key}", "n_regionkey": key // 2}
            for key in range(3)
        ],
        "customer": [
            {
                "c_custkey": key,
                "c_nationkey": rng.choice([None, 0, 1, 2, 9]),
                "c_mktsegment": rng.choice(REGIONS),
            }
            for key in range(60)
        ],
        "orders": [
            {
                "o_custkey": rng.choice([None, *range(70)]),
                "o_orderdate": rng.choice(dates),
            }
            for _ in range(90)
        ],
    }


def build_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    csv_rows = [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in build_csv_files().items()
        for line_no, line in enumerate(lines)
        if line is not None
    ]
    scenarios = [
        BASELINE,
        Scenario("free", 0.1, 100, 0),
        Scenario("dear", 0.1, 9, 50),
        Scenario("idle", 0, 0, 0),
    ]
    return {
        "bank_customers": _generate_customers(rng),
        "customer_snapshots": _generate_snapshots(rng),
        "customer_exits": _generate_exits(rng),
        "crm_scores": _generate_crm_scores(rng),
        "holdout_scores": _generate_holdout_scores(rng),
        "saved_models": _build_saved_models(),
        "training_csv": csv_rows,
        "scoring_csv": csv_rows,
        "campaign_scenarios": [asdict(scenario) for scenario in scenarios],
        **_generate_tpch_tables(rng),
    }


def write_tables(tables: dict[str, list[dict]], output_dir: Path, like: str) -> str:
    """Write the tables as Parquet, using the schemas of the same-named tables in the directory ``like``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
