"""Schema definitions and validation for the input tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from staylift.errors import InputError

HOLDOUT_PREFIX = "test_"
ROSTER = "churn_labels"
LOGS = ("app_usage", "web_visits", "claims")
DELIVERED_TABLES = (ROSTER, *LOGS)

_ROSTER_VALUE_COLUMNS = {"signup_date": "date", "churn": "int", "outreach": "int"}
_STAY_PROBABILITY_COLUMNS = {"p_stay_control": "double", "p_stay_treated": "double"}

_TABLE_COLUMNS = {
    "churn_labels": {"member_id": "bigint", **_ROSTER_VALUE_COLUMNS},
    "app_usage": {
        "member_id": "bigint",
        "event_type": "string",
        "event_time": "timestamp",
    },
    "web_visits": {
        "member_id": "bigint",
        "url": "string",
        "title": "string",
        "description": "string",
        "event_time": "timestamp",
    },
    "claims": {"member_id": "bigint", "icd_code": "string", "diagnosis_date": "date"},
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "roster_changes": {
        "change_id": "bigint",
        "member_id": "bigint",
        "changed_at": "timestamp",
        "is_removal": "boolean",
        **_ROSTER_VALUE_COLUMNS,
    },
    "past_campaign": {
        "member_id": "bigint",
        **_ROSTER_VALUE_COLUMNS,
        **_STAY_PROBABILITY_COLUMNS,
    },
    "score_deliveries": {
        "delivery_id": "bigint",
        "member_id": "bigint",
        "scored_at": "timestamp",
        **_STAY_PROBABILITY_COLUMNS,
    },
    "watch_titles": {"title": "string"},
    "baseline_metrics": {"metric": "string", "metric_value": "double"},
    "campaign_costs": {
        "scenario": "string",
        "contact_cost": "double",
        "member_value": "double",
    },
}


def get_column_types(table: str) -> dict[str, str]:
    """Return a table's column names and types. A holdout table shares the schema of its training table."""
    return dict(_TABLE_COLUMNS[table.removeprefix(HOLDOUT_PREFIX)])


def get_schema_ddl(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in get_column_types(table).items()
    )


def get_time_column(table: str) -> str:
    """Return the name of the single date or timestamp column in a roster or log table."""
    return next(
        name
        for name, dtype in get_column_types(table).items()
        if dtype in ("date", "timestamp")
    )


def header_name(column: str) -> str:
    """Return the CSV header name for a column."""
    return "timestamp" if column == "event_time" else column


def require_columns(
    available: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``InputError`` listing any required columns that are missing."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise InputError(f"{source_name} lacks the column(s) {', '.join(missing)}")


def require_unique_member_ids(members_df: DataFrame, source_name: str) -> None:
    """Raise on a null or duplicate ``member_id``, which would be ranked without a tie-breaker and listed twice."""
    invalid_df = (
        members_df.groupBy("member_id")
        .count()
        .filter(isnull("member_id") | (col("count") > 1))
    )
    if invalid_row := invalid_df.first():
        key, row_count = invalid_row
        raise InputError(
            f"{source_name} has {row_count} row(s) with the member_id {'null' if key is None else key}"
        )


def validate_schema(df: DataFrame, table: str) -> None:
    """Raise ``InputError`` unless ``df`` has every declared column of ``table`` with the expected type."""
    expected = get_column_types(table)
    actual = dict(df.dtypes)
    require_columns(actual, expected, table)
    mismatches = [
        f"{name} is {actual[name]}, not {dtype}"
        for name, dtype in expected.items()
        if actual[name] != dtype
    ]
    if mismatches:
        raise InputError(f"in {table}, {'; '.join(mismatches)}")
