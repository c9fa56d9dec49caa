"""Ingestion jobs for raw CSV deliveries that are already stored as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from staylift.functions.fields import MISSING_WORDS
from staylift.session import new_work_folder
from staylift.sources.deliveries import QUARANTINE, parse_lines, rejected_lines
from staylift.sources.tables import read_table, table_path, write_table

PARSED_LINES_SQL = rf"""
WITH split AS (
    SELECT *, regexp_extract(file_name, '(test_)?([^/]*)\.csv$', ['prefix', 'name']) AS named,
           [if(f LIKE '"%",', replace(f[2:-3], '""', '"'), f[:-2])
            FOR f IN regexp_extract_all(line_text || ',', '"([^"]|"")*",|[^,]*,')] AS fields
    FROM export_lines),
bound AS (
    SELECT line.*, len(line.fields) = len(header.fields) AS fits,
           map(header.fields, [if(f IN {MISSING_WORDS}, NULL, f)
                               FOR f IN list_resize(line.fields, len(header.fields))]) AS field
    FROM split line JOIN split header ON header.file_name = line.file_name AND header.line_no = 1),
timed AS (
    SELECT *, named.name AS table_name,
           field[CASE table_name WHEN 'churn_labels' THEN 'signup_date' WHEN 'claims' THEN 'diagnosis_date'
                                 ELSE 'timestamp' END] AS time_text,
           regexp_extract(time_text, '^(\d{{4}}-\d\d-\d\d)(?:[ T]((?:[01]\d|2[0-3]):\d\d:\d\d)(\.\d+)?'
                                     || '(?:Z|([+-])((?:[01]\d|2[0-3]):[0-5]\d))?)?$',
                          ['day', 'clock', 'fraction', 'sign', 'zone']) AS part
    FROM bound)
SELECT file_name, line_no, line_text, named.prefix = 'test_' AS is_test, table_name, time_text,
       try_cast(regexp_extract(field['member_id'], '^\d{{1,18}}$') AS BIGINT) AS member_id,
       (if(part.day < '0001', NULL, try_cast(trim(part.day || ' ' || part.clock || part.fraction[:7]) AS TIMESTAMP))
        - CASE part.sign WHEN '' THEN INTERVAL 0 HOUR ELSE (ltrim(part.sign, '+') || part.zone || ':00')::INTERVAL END)
           AT TIME ZONE 'UTC' AS event_time,
       if(table_name = 'churn_labels', try_cast(field['churn'] AS INT), NULL) AS churn,
       if(table_name = 'churn_labels', try_cast(field['outreach'] AS INT), NULL) AS outreach,
       if(table_name = 'app_usage', field['event_type'], NULL) AS event_type,
       if(table_name = 'web_visits', field['url'], NULL) AS url,
       if(table_name = 'web_visits', field['title'], NULL) AS title,
       if(table_name = 'web_visits', field['description'], NULL) AS description,
       if(table_name = 'claims', field['icd_code'], NULL) AS icd_code,
       CASE WHEN line_no = 1 THEN 'header' WHEN line_text = '' THEN 'empty' WHEN NOT fits THEN 'field_count'
            WHEN member_id IS NULL AND field['member_id'] IS NOT NULL THEN 'bad_member_id'
            WHEN event_time IS NULL AND time_text IS NOT NULL THEN 'bad_time'
            WHEN table_name = 'churn_labels'
                 AND (field['churn'] NOT IN ('0', '1') OR field['outreach'] NOT IN ('0', '1')) THEN 'bad_flag'
            ELSE 'accepted' END AS outcome
FROM timed"""


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the ``quarantine`` table with the malformed lines and their rejection reasons."""
    rejected_df = rejected_lines(
        parse_lines(read_table(spark, data_dir, "export_lines"))
    )
    return write_table(
        rejected_df,
        table_path(output or new_work_folder(spark, QUARANTINE), QUARANTINE),
    )


QUARANTINE_BAD_LINES_SQL = f"""
SELECT file_name, line_no, outcome AS reason, line_text FROM ({PARSED_LINES_SQL})
WHERE outcome NOT IN ('header', 'empty', 'accepted')"""
