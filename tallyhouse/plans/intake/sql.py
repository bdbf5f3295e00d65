"""The intake reports in DuckDB SQL, written for plainness rather than scale. The tests compare the two."""

from tallyhouse.plans.sql import split_fields, union_all, number

CATALOG_COLUMN_REPORT = union_all(
    ["subscribers", "call_usage", "bank_transactions", "shoe_ledger"],
    """
    SELECT table_name, ordinal_position::INT AS ordinal, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
           (SELECT count(*) FROM {0}) AS row_count, filled_count
    FROM information_schema.columns
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {0}) ON COLUMNS(*) INTO NAME column_name VALUE filled_count)
    USING (column_name) WHERE table_name = '{0}'""",
)


def _cast_failures_sql(table: str, columns: list[str]) -> str:
    report = f"""
    SELECT '{table}' AS table_name, '{{0}}' AS column_name, count(*) - count(text) AS null_count,
           count(*) FILTER (isnan(x)) AS nan_count, count(*) FILTER (NOT isnan(x)) AS number_count,
           count(text) - count(x) AS unreadable_count,
           first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL AND x IS NULL) AS commonest_unreadable
    FROM (SELECT {{0}} AS text, {number("text")} AS x, count(*) OVER (PARTITION BY text) AS n FROM {table})"""
    return union_all(columns, report)


CAST_FAILURE_REPORT = f"""
{_cast_failures_sql("subscribers", ["monthly_charges"])}
UNION ALL {_cast_failures_sql("bank_transactions", ["amount"])}
UNION ALL {_cast_failures_sql("bank_districts", ["a4", "a10", "a11", "a13", "a14", "a16"])}
UNION ALL {_cast_failures_sql("shoe_ledger", ["pares", "t_cajas", "total_usd", "desc_usd", "pago_usd"])}"""

LANDING_FILE_VALIDATION = f"""
WITH measured AS (
    SELECT *, len(CASE feed WHEN 'transactions' THEN {split_fields("raw_line", ";")} ELSE {split_fields("raw_line", ",")} END) AS n
    FROM landing_lines
), judged AS (
    SELECT *, (max(n) FILTER (line_no = 1) OVER (PARTITION BY file_name, feed))::INT AS header_fields,
           CASE WHEN line_no = 1 THEN 'header' WHEN trim(raw_line, ' ') = '' THEN 'blank'
                WHEN n < header_fields THEN 'short' WHEN n > header_fields THEN 'long' ELSE 'good' END AS kind
    FROM measured
)
SELECT file_name, feed, header_fields, count(*) FILTER (kind = 'good') AS good_lines,
       count(*) FILTER (kind = 'short') AS short_lines, count(*) FILTER (kind = 'long') AS long_lines,
       count(*) FILTER (kind = 'blank') AS blank_lines,
       header_fields IS NOT NULL AND short_lines + long_lines = 0 AS passed
FROM judged GROUP BY file_name, feed, header_fields"""
