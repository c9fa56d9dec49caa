"""Ingest delivered CSV files line by line, recording an outcome for every line.

A delivery is a directory tree of files named ``<table>.csv`` or ``test_<table>.csv``, which may be compressed
(``.gz``, ``.bz2``) or be directories of part files. Each file has its own header and column order, and
multiline fields are not supported. Any other file that looks like data fails the load with an error naming it.
Non-data files such as notes, and files whose base name starts with ``_`` or ``.``, are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    col,
    count_if,
    explode,
    get,
    lit,
    regexp_extract,
    size,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from staylift.errors import InputError
from staylift.functions.fields import (
    null_if_missing,
    parse_flag,
    parse_member_id,
    split_fields,
    unquote,
)
from staylift.functions.times import parse_utc, utc_date
from staylift.operators.lookup import lookup_join
from staylift.session import materialize, new_work_folder
from staylift.sources.folders import SharedPath, escape_glob
from staylift.sources.schemas import (
    DELIVERED_TABLES,
    HOLDOUT_PREFIX,
    get_column_types,
    header_name,
    get_time_column,
)
from staylift.sources.tables import write_tables
from staylift.sources.text import (
    first_lines,
    locate_lines,
    number_lines,
    scan_lines,
    without_carriage_return,
)

QUARANTINE = "quarantine"
TYPED_TABLES = tuple(
    prefix + table for prefix in ("", HOLDOUT_PREFIX) for table in DELIVERED_TABLES
)

# Possible outcomes of parsing a line. Rejection reasons are listed in the order they are checked.
HEADER = "header"
EMPTY = "empty"
ACCEPTED = "accepted"
REJECTION_REASONS = ("field_count", "bad_member_id", "bad_time", "bad_flag")

# Maps each validated field to its parser and the rejection reason used when parsing fails.
_FIELD_VALIDATORS = {
    "member_id": (parse_member_id, "bad_member_id"),
    "event_time": (parse_utc, "bad_time"),
    "churn": (parse_flag, "bad_flag"),
    "outreach": (parse_flag, "bad_flag"),
}
_TEXT_FIELDS = ("event_type", "url", "title", "description", "icd_code")
_FIELDS = (*_FIELD_VALIDATORS, *_TEXT_FIELDS)

_TABLE_NAME_PATTERN = "|".join(DELIVERED_TABLES)
_LOADABLE_FILE_PATTERN = (
    rf"(?:\A|/)({HOLDOUT_PREFIX})?({_TABLE_NAME_PATTERN})\.csv(?:\.gz|\.bz2|/[^/]+)?\z"
)
_DATA_FILE_PATTERN = (
    rf"(?i)(\A|/)({HOLDOUT_PREFIX})?({_TABLE_NAME_PATTERN})[^/]*\z|\.csv\b"
)
_MAX_HIDDEN_DEPTH = 8


def scan_files(
    spark: SparkSession, folder: str, stream_reader: DataStreamReader | None = None
) -> DataFrame:
    """Read the raw lines of all files under ``folder``, in batch mode or through ``stream_reader``.

    Spark skips hidden directories such as ``_late`` unless listed explicitly, so a glob matches them at every depth.
    """
    root = SharedPath(spark, folder)
    if not root.exists():
        raise InputError(f"{folder} does not exist")
    if too_deep_path := root.first_match("*/" * (_MAX_HIDDEN_DEPTH + 1) + "*"):
        raise InputError(
            f"{too_deep_path} lies more than {_MAX_HIDDEN_DEPTH} folders deep"
        )
    # Escape twice because brace expansion removes one level of escaping.
    root_glob = escape_glob(escape_glob(root.name))
    patterns = ",".join(
        [
            root_glob,
            *(f"{root_glob}/{'*/' * depth}[_.]*" for depth in range(_MAX_HIDDEN_DEPTH)),
        ]
    )
    path = f"{escape_glob(str(root.parent))}/{{{patterns}}}"
    lines_df = scan_lines(stream_reader or spark.read, path, recursiveFileLookup=True)
    return lines_df.withColumn("line_text", without_carriage_return(col("line_text")))


def bind_fields(lines_df: DataFrame, headers_df: DataFrame | None = None) -> DataFrame:
    """Split lines into named fields using each file's header from ``headers_df``, or its first line by default.

    Adds ``is_test``, ``table_name``, ``fits_header`` and a ``<field>_text`` column for every known field,
    which is null if the value is missing or the table has no such field.
    """
    layouts_df = _parse_file_layouts(
        lines_df.filter(col("line_no") == 1) if headers_df is None else headers_df
    )
    split_df = lookup_join(lines_df, layouts_df, ["file_name"]).withColumn(
        "fields", split_fields(col("line_text"))
    )
    # Transform the fields as an array: nine separate expressions make the generated method too large for the JIT.
    unquoted = transform("positions", lambda position: unquote(get("fields", position)))
    field_values = transform(unquoted, lambda value: null_if_missing(value))
    return split_df.withColumn("texts", field_values).select(
        *lines_df.columns,
        "is_test",
        "table_name",
        (size("fields") == col("width")).alias("fits_header"),
        *(
            col("texts")[index].alias(f"{field}_text")
            for index, field in enumerate(_FIELDS)
        ),
    )


def parse_lines(lines_df: DataFrame, headers_df: DataFrame | None = None) -> DataFrame:
    """Parse each line into typed fields and add its validation ``outcome``.

    Each table's signup date, timestamp or diagnosis date is mapped to ``event_time``. Lines without a
    ``line_no`` require ``headers_df``; until they are numbered, header lines are marked as rejected.
    """
    typed_df = bind_fields(lines_df, headers_df).withColumns(
        {
            field: parse(col(f"{field}_text"))
            for field, (parse, _) in _FIELD_VALIDATORS.items()
        }
    )
    outcome = (
        when(col("line_no") == 1 if headers_df is None else lit(False), HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(~col("fits_header"), "field_count")
    )
    for field, (_, reason) in _FIELD_VALIDATORS.items():
        outcome = outcome.when(
            col(f"{field}_text").isNotNull() & col(field).isNull(), reason
        )
    return typed_df.select(
        *lines_df.columns,
        "is_test",
        "table_name",
        *_FIELD_VALIDATORS,
        *(col(f"{field}_text").alias(field) for field in _TEXT_FIELDS),
        # The generator blocks predicate pushdown. A pushed-down outcome filter would re-split the line per reference.
        explode(array(outcome.otherwise(ACCEPTED))).alias("outcome"),
    )


def accepted_lines(df: DataFrame) -> DataFrame:
    """Return the accepted lines of all tables in a common schema, with their source file and line number."""
    return df.filter(col("outcome") == ACCEPTED).select(
        "file_name", "line_no", "is_test", "table_name", *_FIELDS
    )


def rejected_lines(df: DataFrame) -> DataFrame:
    """Return the rejected lines, each with the first rejection reason that applies."""
    rejected_df = df.filter(col("outcome").isin(*REJECTION_REASONS))
    return rejected_df.select(
        "file_name", "line_no", col("outcome").alias("reason"), "line_text"
    )


def count_line_outcomes(df: DataFrame) -> DataFrame:
    """Count the accepted, rejected and empty lines in each file."""
    outcome = col("outcome")
    return df.groupBy("file_name").agg(
        count_if(outcome == ACCEPTED).alias("accepted_lines"),
        count_if(outcome.isin(*REJECTION_REASONS)).alias("rejected_lines"),
        count_if(outcome == EMPTY).alias("empty_lines"),
    )


class StagedLines(NamedTuple):
    """Parsed lines as staged (``stored``) and with line numbers (``numbered``), which requires a small join."""

    stored: DataFrame
    numbered: DataFrame

    def destinations(self) -> dict[str, DataFrame]:
        """Return the typed training tables, holdout tables and quarantine table, keyed by name.

        Date columns are derived from the UTC date of ``event_time``.
        """
        tables = {QUARANTINE: rejected_lines(self.numbered)}
        event_date = utc_date(col("event_time"))
        for table in TYPED_TABLES:
            table_df = self.stored.filter(
                (col("outcome") == ACCEPTED)
                & (col("table_name") == table.removeprefix(HOLDOUT_PREFIX))
                & (col("is_test") == table.startswith(HOLDOUT_PREFIX))
            )
            tables[table] = table_df.select(
                *(
                    event_date.alias(name) if dtype == "date" else name
                    for name, dtype in get_column_types(table).items()
                )
            )
        return tables


def stage_lines(raw_df: DataFrame, folder: str, staging_dir: str) -> StagedLines:
    """Parse data files on read and stage them by table, without storing or shuffling accepted lines' raw text."""
    lines_df = locate_lines(raw_df, folder).filter(
        col("file_name").rlike(_DATA_FILE_PATTERN)
    )
    parsed_df = parse_lines(lines_df, first_lines(lines_df))
    pruned_df = parsed_df.withColumn(
        "line_text", when(col("outcome") != ACCEPTED, col("line_text"))
    )
    pruned_df.write.partitionBy("is_test", "table_name").parquet(staging_dir)
    stored_df = raw_df.sparkSession.read.schema(pruned_df.schema).parquet(staging_dir)
    outcome = when(col("line_no") == 1, HEADER).otherwise(col("outcome"))
    return StagedLines(
        stored_df, number_lines(stored_df).withColumn("outcome", outcome)
    )


def load_deliveries(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> DataFrame:
    """Load all files under ``folder`` into typed tables and a quarantine table in ``output``.

    With ``strict``, a rejected line raises ``InputError`` before any table is replaced. Returns the
    accepted lines.
    """
    staged = stage_lines(
        scan_files(spark, folder), folder, new_work_folder(spark, "parsed-lines")
    )
    rejected_row = rejected_lines(staged.numbered).first() if strict else None
    if rejected_row:
        raise InputError(
            f"{rejected_row.file_name}, line {rejected_row.line_no}: {rejected_row.reason}"
        )
    write_tables(staged.destinations(), output)
    return accepted_lines(staged.numbered)


def _parse_file_layouts(header_lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its table, column count and the position of each known field."""
    headers_df = header_lines_df.select(
        "file_name",
        (regexp_extract("file_name", _LOADABLE_FILE_PATTERN, 1) != "").alias("is_test"),
        regexp_extract("file_name", _LOADABLE_FILE_PATTERN, 2).alias("table_name"),
        transform(split_fields(col("line_text")), unquote).alias("names"),
    )
    expected_names = array(*map(_expected_header_name, _FIELDS))
    layout_columns = {
        "width": size("names"),
        "positions": transform(
            expected_names, lambda name: (array_position("names", name) - 1).cast("int")
        ),
        "missing": array_except(array_compact(expected_names), "names"),
    }
    layouts_df = materialize(headers_df.withColumns(layout_columns).drop("names"))
    _validate_layouts(layouts_df)
    return layouts_df


def _expected_header_name(field: str) -> Column:
    """Return the CSV header name of ``field`` for the row's table, or null if the table has no such field."""
    name = lit(None).cast("string")
    for table in DELIVERED_TABLES:
        column = get_time_column(table) if field == "event_time" else field
        if column in get_column_types(table):
            name = when(col("table_name") == table, header_name(column)).otherwise(name)
    return name


def _validate_layouts(layouts_df: DataFrame) -> None:
    invalid_row = (
        layouts_df.filter((size("missing") > 0) | (col("table_name") == ""))
        .orderBy("file_name")
        .first()
    )
    if invalid_row and invalid_row.missing:
        raise InputError(
            f"the header of {invalid_row.file_name} lacks the column(s) {', '.join(invalid_row.missing)}"
        )
    if invalid_row:
        raise InputError(
            f"{invalid_row.file_name} is no CSV file of any of the tables {', '.join(DELIVERED_TABLES)}"
        )
