"""Pre-run data quality checks against the documented schemas. No input row is modified or dropped."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
    xxhash64,
)

from staylift.functions.times import (
    OBSERVATION_END,
    as_utc_timestamp,
    utc_midnight,
    utc_date,
)
from staylift.operators.reshape import union_all, fill_missing_keys
from staylift.session import materialize
from staylift.sources.schemas import (
    HOLDOUT_PREFIX,
    ROSTER,
    validate_schema,
    get_column_types,
    get_time_column,
)
from staylift.sources.tables import Logs

# ICD-10 code format, such as E11.9 or I10.
ICD_CODE_PATTERN = r"\A[A-Z][0-9][A-Z0-9]([.][A-Z0-9]{1,4})?\z"

# Each task holds its distinct rows in memory, so the partition count scales with log size, not session config.
ROWS_PER_TASK = 400_000
SAMPLED_PER_TASK = 50


def validate_inputs(
    training: DataFrame, holdout: DataFrame, logs: Logs, as_of: date = OBSERVATION_END
) -> DataFrame:
    """Validate column names and types, then return the ``violations`` count per table and rule."""
    rosters = {ROSTER: training, HOLDOUT_PREFIX + ROSTER: holdout}
    for name, table in {**rosters, **logs._asdict()}.items():
        validate_schema(table, name)
    roster_rows = union_all(
        table.select(lit(name).alias("table_name"), "member_id", "signup_date")
        for name, table in rosters.items()
    )
    is_training = col("table_name") == ROSTER
    members = materialize(
        roster_rows.groupBy("member_id").agg(
            F.min("signup_date").alias("first_signup"),
            (F.max(is_training) & F.max(~is_training)).alias("on_both"),
        )
    )
    return _check_rosters(roster_rows, members, as_of).unionByName(
        _check_logs(logs, members, as_of)
    )


def _check_rosters(
    roster_rows: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    rules = {
        "null_time": count_if(isnull("signup_date")),
        "after_end": count_if(col("signup_date") > as_of),
        "in_both_rosters": count_if("on_both"),
    }
    return _report(
        roster_rows.join(members, "member_id", "left"),
        [ROSTER, HOLDOUT_PREFIX + ROSTER],
        F.count("*"),
        rules,
    )


def _check_logs(logs: Logs, members: DataFrame, as_of: date) -> DataFrame:
    daily_counts = union_all(
        _aggregate_member_days(name, log, members, as_of)
        for name, log in logs._asdict().items()
    )

    def count_violations(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")))

    rules = {
        "null_time": count_violations(isnull("day")),
        "after_end": count_violations(col("after_end")),
        "null_member": count_violations(isnull("member_id")),
        "unknown_member": count_violations(isnotnull("member_id") & isnull("on_both")),
        "before_signup": count_violations(col("day") < col("first_signup")),
        "repeated_row": F.sum("rows") - F.sum("distinct_rows"),
        "bad_text": count_violations(col("bad_text")),
    }
    return _report(daily_counts, Logs._fields, F.sum("rows"), rules)


def _aggregate_member_days(
    name: str, log: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate a log by member, day and violation flags, and join each member's roster attributes.

    Partitioning by member lets the aggregations and join run without another shuffle. Rows with skewed keys
    are pre-aggregated across many tasks, so that neither a hot key nor duplicate rows overload a single task.
    """

    def aggregate_daily(rows: DataFrame) -> DataFrame:
        distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
        return (
            distinct.withColumns(
                {
                    "day": utc_date(col("time")),
                    "after_end": col("time") > utc_midnight(as_of),
                }
            )
            .groupBy("member_id", "day", "after_end", "bad_text")
            .agg(F.sum("copies").alias("rows"), F.count("*").alias("distinct_rows"))
            .join(members, "member_id", "left")
            .withColumn("table_name", lit(name))
        )

    rows = _select_validation_fields(name, log)
    skewed_hashes = _find_skewed_member_hashes(log)
    n_partitions = max(
        log.sparkSession.sparkContext.defaultParallelism,
        math.ceil(log.count() / ROWS_PER_TASK),
    )
    if not skewed_hashes:
        return aggregate_daily(rows.repartition(n_partitions, "member_id"))
    is_skewed = xxhash64("member_id").isin(skewed_hashes)
    parts = rows.filter(~is_skewed).repartition(n_partitions, "member_id"), rows.filter(
        is_skewed
    ).repartition(n_partitions)
    return union_all(map(aggregate_daily, parts))


def _find_skewed_member_hashes(log: DataFrame) -> list[int]:
    """Return hashes of ids (including null) that alone would fill a task. Sampling affects only the plan, not counts."""
    sample = log.select(xxhash64("member_id").alias("account")).sample(
        SAMPLED_PER_TASK / ROWS_PER_TASK, seed=0
    )
    return [
        row.account
        for row in sample.groupBy("account")
        .count()
        .filter(col("count") > SAMPLED_PER_TASK)
        .collect()
    ]


def _select_validation_fields(name: str, log: DataFrame) -> DataFrame:
    is_valid_text = {
        "app_usage": col("event_type") == "session",
        "web_visits": col("title") != "",
        "claims": col("icd_code").rlike(ICD_CODE_PATTERN),
    }[name]
    time = as_utc_timestamp(log, get_time_column(name))
    text_cols = [
        column for column, dtype in get_column_types(name).items() if dtype == "string"
    ]
    content = text_cols[0] if len(text_cols) == 1 else _hash_texts(text_cols)
    return log.select(
        "member_id",
        time.alias("time"),
        (~is_valid_text.eqNullSafe(True)).alias("bad_text"),
        content,
    )


def _hash_texts(texts: Sequence[str]) -> Column:
    """Hash text columns with SHA-256 to reduce shuffle size. Length prefixes encode boundaries and null vs. empty."""
    lengths = (coalesce(octet_length(column), lit(-1)) for column in texts)
    return unhex(sha2(concat_ws(",", *lengths, *texts), 256)).alias("content")


def _report(
    rows: DataFrame, tables: Sequence[str], total: Column, rules: Mapping[str, Column]
) -> DataFrame:
    counts = rows.groupBy("table_name").agg(
        total.alias("total_rows"), *(count.alias(rule) for rule, count in rules.items())
    )
    filled = fill_missing_keys(counts, "table_name", tables, ["total_rows", *rules])
    unpivoted = filled.unpivot(
        ["table_name", "total_rows"], list(rules), "rule", "violations"
    )
    return unpivoted.select("table_name", "rule", "violations", "total_rows")
