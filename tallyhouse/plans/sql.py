"""DuckDB SQL builders shared by the reference queries."""

_NUMBER_PATTERN = r"\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*"


def number(expr: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that parses a string as a number or NaN. Unparseable values become null."""
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN TRY_CAST({expr} AS {data_type}) END)"


def parse_date(expr: str) -> str:
    """Build SQL that parses a yyyy-MM-dd string as a date. Invalid dates become null."""
    return f"(CASE WHEN {expr} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}' THEN TRY_CAST({expr} AS DATE) END)"


def hash_bucket(key: str) -> str:
    """Build SQL that hashes a key into a bucket from 0 to 99."""
    return f"(('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT % 100)::INT"


def side(key: str) -> str:
    """Build SQL that assigns a key to the training or test set using a 70/30 hash split."""
    return f"(CASE WHEN {hash_bucket(key)} < 70 THEN 'training' ELSE 'test' END)"


def union_all(names, query_template: str) -> str:
    """Substitute each name for ``{0}`` in the template and combine the queries with UNION ALL."""
    return "\nUNION ALL\n".join(query_template.format(name) for name in names)


def profile_sections(table: str, categorical_cols, numeric_cols) -> str:
    """Build SQL for the ``frequency`` and ``statistics`` sections of a cleaning report."""
    frequency_template = (
        f"SELECT 'frequency', '{{0}}', {{0}}, count(*) FROM {table} GROUP BY {{0}}"
    )
    statistics_template = f"""
        SELECT 'statistics', '{{0}}', unnest(['count', 'mean', 'stddev', 'min', 'max']),
               unnest([count(x), avg(x), stddev_samp(x), min(x), max(x)])
        FROM (SELECT {{0}}::DOUBLE AS x FROM {table})"""
    return f"{union_all(categorical_cols, frequency_template)}\nUNION ALL\n{union_all(numeric_cols, statistics_template)}"


def split_fields(line: str, separator: str) -> str:
    """Build SQL that splits a delimited line into a list of unquoted fields. Empty fields become null."""
    pattern = f"""'("(?:[^"]|"")*"|[^{separator}]*){separator}'"""
    unquoted = """CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END"""
    return f"[nullif({unquoted}, '') FOR f IN regexp_extract_all({line} || '{separator}', {pattern}, 1)]"


def landed_records(feed: str, separator: str) -> str:
    """Build SQL that parses a feed's raw lines into ``file_name`` and a ``field`` list, skipping headers and blanks."""
    return f"""(
        SELECT file_name, {split_fields("raw_line", separator)} AS field FROM landing_lines
        WHERE feed = '{feed}' AND line_no != 1 AND trim(raw_line, ' ') != '')"""
