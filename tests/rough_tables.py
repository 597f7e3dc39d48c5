"""Generate a copy of the sample tables with synthetic data quality issues for testing."""

import random
from pathlib import Path

import pyarrow.parquet as pq

from holdfast.sources.schemas import RECORD_KEYS, SCHEMAS
from tests.support import write_inputs

_NON_NULLABLE_COLUMNS = """
    snapshot_id policy_id event_id loaded_at party_id subject_id as_of_hist_dt macro_date line_no experiment_id
    profile_id file_name reply_id search_id replied_at vec_id attempt_id attempt_no interview_id question_id
    question_no question_text recorded_at conv_id
""".split()

# Columns set to a single value in about a third of each table's rows to simulate data skew.
_SKEWED_COLUMNS = {
    "policy_snapshots": ["policy_id", "pln_id", "prior_prob"],
    "policy_events": ["agmt_pkge_id", "prcs_dt"],
    "policy_persons": ["household_id", "agmt_pkge_id", "as_of_hist_dt"],
    "service_requests": ["policy_nbr", "sr_create_dt"],
    "loans_a": ["acc_id", "loan_num"],
    "loans_b": ["annual_income", "state"],
    "scorer_replies": ["search_id"],
    "interview_attempts": ["interview_id"],
    "conversations": ["conv_id"],
    "embeddings": ["embedding"],
}


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, injecting hot keys, nulls in nullable columns and duplicate rows, and randomize row order."""
    rng, tables = random.Random(7), {}
    for name in SCHEMAS:
        if not (path := Path(source_dir) / f"{name}.parquet").exists():
            continue
        rows = pq.read_table(path).to_pylist()
        key_columns = RECORD_KEYS.get(name, [])
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        hot_values = {
            column: rows[len(rows) // 2][column]
            for column in _SKEWED_COLUMNS.get(name, [])
        }
        nullable_columns = [
            c
            for c in rows[0]
            if c not in _NON_NULLABLE_COLUMNS
            and (name, c) != ("households", "household_id")
        ]
        for row in rows:
            row.update(hot_values if rng.random() < 1 / 3 else {})
            row.update(
                {column: None for column in nullable_columns if rng.random() < 0.04}
            )
        if key_columns:
            rows += rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
        tables[name] = rng.sample(rows, len(rows))
    return write_inputs(output_dir, **tables)
