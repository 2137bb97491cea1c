"""Builders for small test source tables. All borrowers, amounts and corrupt lines are synthetic."""

import csv
import io
import random
import uuid
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditloom import domain, schemas
from creditloom.operators.trees import Node
from creditloom.runtime import create_small_dataframe

Record = dict[str, Any]


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` and a DDL schema such as ``'name string, age int'``."""
    return create_small_dataframe(spark, rows, StructType.fromDDL(schema_ddl))


def create_signals_df(spark: SparkSession, *borrowers: Record) -> DataFrame:
    """Create a signals DataFrame; ids default to B_0, B_1, ... and other columns to null."""
    records = (
        {"borrower_id": f"B_{i}"} | overrides for i, overrides in enumerate(borrowers)
    )
    rows = [
        tuple(record.get(name) for name in schemas.SIGNALS.names) for record in records
    ]
    return create_small_dataframe(spark, rows, schemas.SIGNALS)


def write_tables(folder: Path, **tables: list[Record]) -> str:
    """Write all source tables to ``folder``; unspecified tables are empty."""
    for name in schemas.SOURCE_TABLES:
        append_source_file(folder, name, tables.get(name, []))
    return str(folder)


def append_source_file(folder: Path | str, name: str, records: list[Record]) -> None:
    """Atomically add a file to a source table, so a running stream never sees a partial write."""
    table_dir = Path(folder, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        records, to_arrow_schema(schemas.SOURCE_TABLES[name])
    )
    pq.write_table(arrow_table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def read_source_records(data_dir: str, name: str) -> list[Record]:
    """Read a source table as a list of records."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def make_selection(
    selection_id: int, age_min: int = 0, age_max: int = 200, **filters: list
) -> Record:
    """Build a saved selection record; unspecified filters default to empty lists."""
    facets = (
        "borrower_types",
        "risk_categories",
        "employment_types",
        "locations",
        "loan_statuses",
    )
    age_range = {"age_min": age_min, "age_max": age_max}
    return {
        "selection_id": selection_id,
        **age_range,
        **dict.fromkeys(facets, []),
        **filters,
    }


def make_random_tree(
    rng: random.Random, features: tuple[str, ...], depth: int
) -> tuple[Node, ...]:
    """Build a random unbalanced tree that may split on the same feature more than once.

    Thresholds often equal feature values, which exercises boundary comparisons.
    """
    nodes: list[Node] = []

    def build_subtree(levels: int) -> int:
        index = len(nodes)
        nodes.append(Node.leaf(rng.randint(1, 50), rng.uniform(-1, 1)))
        if levels and rng.random() < 0.85:
            left = build_subtree(levels - 1)
            right = build_subtree(levels - 1)
            split = (
                rng.choice(features),
                rng.choice([0.0, 0.25, 0.5, 1.0]),
                rng.random() < 0.5,
            )
            nodes[index] = Node(
                *split, left, right, nodes[left].cover + nodes[right].cover, None
            )
        return index

    build_subtree(depth)
    return tuple(nodes)


def format_csv_line(values: Iterable[Any], quoting: int = csv.QUOTE_MINIMAL) -> str:
    """Format ``values`` as one CSV line of a signal file."""
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def generate_dirty_tables(
    num_borrowers: int = 240, seed: int = 7
) -> dict[str, list[Record]]:
    """Generate all source tables with dirty data that still satisfies their key constraints.

    Each feed is skewed, with about a third of its rows belonging to a single borrower.
    """
    rng = random.Random(seed)
    known_ids = [f"B_{999_900 + i:06d}" for i in range(num_borrowers)]
    candidate_ids = known_ids[: num_borrowers * 9 // 10] + [
        f"B_{i:06d}" for i in range(20)
    ]
    hot_key = known_ids[101]

    def choice_or_null(*values: Any) -> Any:
        return None if rng.random() < 0.08 else rng.choice(values)

    def sample_borrower_id() -> str:
        return hot_key if rng.random() < 1 / 3 else rng.choice(candidate_ids)

    def sample_month_end_time() -> datetime:
        hours = rng.choice([-30, -1, 0, 5])
        return datetime(2024, rng.choice([2, 3]), 1, tzinfo=UTC) + timedelta(
            hours=hours
        )

    def add_duplicates(records: list[Record]) -> list[Record]:
        duplicated = records + rng.sample(records, len(records) // 8) + records[:1] * 60
        return rng.sample(duplicated, len(duplicated))

    def make_signals() -> Record:
        return {
            "age": choice_or_null(17, 18, 24, 25, 40, 41, 69, 70),
            "location": choice_or_null(
                *domain.LOCATIONS, "Rural ", "Périurbain", "Ferryman's Reach", ""
            ),
            "employment_type": choice_or_null(
                *domain.EMPLOYMENT_TYPES, "gig worker", 'a, "b"\n\\c 😀'
            ),
            "borrower_type": choice_or_null(*domain.SEGMENTS * 4, "thin file"),
            "credit_score": choice_or_null(
                0.0, 300.0, 850.0, 997.0, float(rng.randint(400, 800))
            ),
            "traditional_payment_history_pct": choice_or_null(
                0.25, 100.0, 101.0, rng.uniform(0, 100)
            ),
            "credit_inquiries": choice_or_null(-1.0, 0.0, 1.0, 2.0),
            "utility_on_time_pct": choice_or_null(
                -6.0, 104.0, *[rng.uniform(0, 100)] * 4
            ),
            "rent_avg_days_late": choice_or_null(
                None, 0.0, 60.0, 95.0, *[rng.uniform(0, 30)] * 3
            ),
            "mobile_disconnects": choice_or_null(0, 0, 1, 2, 4),
            "avg_bank_balance": choice_or_null(
                -900.0, -1.0, 1.015, 0.125, *[rng.uniform(0, 9e4)] * 9
            ),
            "overdraft_events": choice_or_null(0, 1, 2, 8),
            "job_tenure_months": choice_or_null(0.0, 0.5, 1.5, 36.0, 480.0),
            "monthly_income": choice_or_null(
                -1.0, 0.0, 1.015, *[round(rng.uniform(1, 9e3), 2)] * 4
            ),
            "income_fluctuation_pct": choice_or_null(
                0.0, 50.0, 85.0, rng.uniform(0, 50)
            ),
            "existing_debt": choice_or_null(0.0, 2.675, rng.uniform(0, 5e4)),
        }

    def make_score(borrower_id: str) -> Record:
        return {
            "borrower_id": borrower_id,
            "assessment_date": rng.choice([date(2023, 5, 1), date(2024, 1, 31)]),
            "risk_probability": choice_or_null(
                0.0, 0.15, 0.2, 0.5, 0.6, 1.0, round(rng.random(), 6)
            ),
            "model_version": rng.choice(["v0.8", "v0.9"]),
        }

    def make_application(index: int) -> Record:
        amount = choice_or_null(1.01, 1.02, 4999.99, 5000.0, 15000.0, 30000.0)
        return {
            "application_id": f"APP_{999_700 + index:06d}",
            "borrower_id": choice_or_null(sample_borrower_id()),
            "application_date": choice_or_null(
                date(2023, 7, 1), date(2023, 12, 31), date(2024, 1, 30)
            ),
            "requested_loan_amount": amount,
            "approved_loan_amount": choice_or_null(amount, amount, 0.0, 750.5),
            "loan_status": choice_or_null(
                *["Approved"] * 4, "Declined", "Declined", "Pending", "approved"
            ),
            "received_at": sample_month_end_time(),
        }

    def make_update(index: int) -> Record:
        timestamps = {
            "observed_at": sample_month_end_time(),
            "received_at": sample_month_end_time(),
        }
        return {
            "update_id": index,
            "borrower_id": choice_or_null(sample_borrower_id()),
            **timestamps,
            **make_signals(),
        }

    def make_line(index: int) -> Record:
        values = [
            choice_or_null(f"B_{index}"),
            *make_signals().values(),
            choice_or_null(0, 1),
        ]
        if rng.random() < 0.3:
            values[rng.randrange(1, 18)] = rng.choice(
                ["NaN", "inf", "1e3", "5%", 2**31, "1e999"]
            )
        text = format_csv_line(values, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        text = rng.choice(
            [text] * 9 + ["", text[:30], text + ",1", text.replace(",", ";")]
        )
        lineage = {
            "line_id": index,
            "file_name": f"{index % 3}.csv",
            "line_no": index // 3 + 1,
        }
        return lineage | {"line_text": text}

    signals = [
        {
            "borrower_id": borrower_id,
            **make_signals(),
            "is_default": choice_or_null(0, 0, 1),
        }
        for borrower_id in known_ids
    ]
    months = (0, 3, 6, 7, 35, 40)
    multiples = (1.0, 2.5, 4.37)
    outcomes = [
        {
            "borrower_id": borrower_id,
            "is_default": choice_or_null(0, 1),
            "months_to_default": choice_or_null(*months),
        }
        for borrower_id in rng.sample(candidate_ids, len(candidate_ids) * 9 // 10)
        if borrower_id != hot_key
    ]
    trees = [
        (
            segment,
            step // 2 + 1,
            make_random_tree(rng, features[1:], depth=min(step, 4)),
        )
        for segment, features in domain.FEATURES_BY_SEGMENT.items()
        for step in range(9)
    ]
    return {
        "borrower_signals": rng.sample(signals, num_borrowers),
        "signal_file_lines": [make_line(i) for i in range(num_borrowers)],
        "signal_updates": add_duplicates(
            [make_update(i) for i in range(num_borrowers)]
        ),
        "risk_scores": [
            make_score(borrower_id) for borrower_id in candidate_ids[20:-5]
        ],
        "risk_score_updates": add_duplicates(
            [
                {
                    "rescore_id": i,
                    **make_score(sample_borrower_id()),
                    "received_at": sample_month_end_time(),
                }
                for i in range(num_borrowers)
            ]
        ),
        "loan_outcomes": add_duplicates(
            [
                {"borrower_id": hot_key, "is_default": 1, "months_to_default": 0},
                *outcomes,
            ]
        ),
        "loan_requests": [
            {
                "borrower_id": borrower_id,
                "day_offset": choice_or_null(0, 364),
                "income_multiple": choice_or_null(*multiples),
            }
            for borrower_id in candidate_ids
        ],
        "loan_applications": add_duplicates(
            [make_application(i) for i in range(num_borrowers * 3)]
        ),
        "model_trees": [
            {
                "tree_id": tree_id,
                "borrower_type": segment,
                "boosting_round": step,
                "nodes": nodes,
            }
            for tree_id, (segment, step, nodes) in enumerate(
                rng.sample(trees, len(trees))
            )
        ],
        "saved_selections": [
            make_selection(1),
            make_selection(
                2, borrower_types=[*domain.SEGMENTS, "thin file", "Unheard of"]
            ),
            make_selection(
                3,
                borrower_types=list(domain.SEGMENTS),
                risk_categories=list(domain.TIERS),
            ),
            make_selection(
                4, 25, 40, risk_categories=["Low Risk", "High Risk", "Low Risk"]
            ),
            make_selection(5, loan_statuses=["Declined", None]),
            make_selection(
                6,
                loan_statuses=["Approved", "Pending"],
                locations=["Ferryman's Reach", ""],
            ),
            make_selection(
                7, loan_statuses=["Approved", "Declined", "Pending", "approved"]
            ),
            make_selection(8, employment_types=[None]),
            make_selection(2**40, 40, 25),
        ],
    }
