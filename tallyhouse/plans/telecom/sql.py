"""The telecom reports in DuckDB SQL, written for plainness rather than scale. The tests compare the two."""

from itertools import combinations

from tallyhouse.plans.sql import split_fields, union_all, landed_records, number
from tallyhouse.sources.tables import USAGE_MEASURES

_CHARGE = number("monthly_charges", "FLOAT")

# NaN is told by its text, since DuckDB may answer isnan() from Parquet statistics, which leave NaN out.
_KNOWN_VALUES = """
    SELECT '{0}' AS measure, churn, CASE WHEN {0}::VARCHAR NOT LIKE '%nan' THEN {0}::DOUBLE END AS x FROM call_usage"""

_MEASURES = f"WITH measures AS ({union_all(USAGE_MEASURES, _KNOWN_VALUES)})"


def _bin_index_sql(bins: int) -> str:
    return f"CASE WHEN lo = hi THEN 1 ELSE least(floor(1 + {bins} * (x - lo) / (hi - lo)), {bins}) END::INT"


SUBSCRIBER_FILE_INFERENCE = f"""
WITH header AS (
    SELECT {split_fields("raw_line", ",")} AS names FROM landing_lines
    WHERE feed = 'subscribers' AND line_no = 1 ORDER BY file_name LIMIT 1
), cells AS (
    SELECT generate_subscripts(field, 1) AS ordinal, unnest(field) AS text FROM {landed_records("subscribers", ",")}
), filled AS (
    SELECT *, regexp_full_match(text, '[+-]?[0-9]+') AS whole FROM cells WHERE text IS NOT NULL
), types AS (
    SELECT ordinal, count(*) AS value_count,
           CASE WHEN bool_and(whole AND TRY_CAST(text AS INT) IS NOT NULL) THEN 'int'
                WHEN bool_and(whole AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
                WHEN bool_and({number("text")} IS NOT NULL) THEN 'double' END AS inferred_type
    FROM filled GROUP BY ordinal
)
SELECT ordinal::INT AS ordinal, column_name, coalesce(inferred_type, 'string') AS inferred_type,
       coalesce(value_count, 0) AS value_count
FROM (SELECT generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name FROM header)
LEFT JOIN types USING (ordinal)"""

SUBSCRIBER_STAGING_APPEND = f"""
SELECT nullif(customer_id, '') AS customer_id, nullif(gender, '') AS gender, {_CHARGE} AS charge,
       NULL::VARCHAR AS source_file
FROM subscribers
UNION ALL
SELECT field[1], field[2], {number("field[7]", "FLOAT")}, file_name FROM {landed_records("subscribers", ",")}"""

SUBSCRIBER_STAGING_UPSERT = f"""
SELECT customer_id, gender, {_CHARGE} AS charge, min(delivery_no) OVER (PARTITION BY customer_id) AS first_delivery,
       delivery_no AS last_delivery
FROM subscribers WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id
                           ORDER BY delivery_no DESC, charge DESC NULLS LAST, gender DESC NULLS LAST) = 1"""

MONTHLY_CHARGE_HISTOGRAM = f"""
WITH charges AS (
    SELECT x, min(x) OVER () AS lo, max(x) OVER () AS hi
    FROM (SELECT {_CHARGE}::DOUBLE AS x FROM subscribers) WHERE isfinite(x)
), bins AS (
    SELECT unnest(range(1, 21))::INT AS bin, lo, hi FROM (SELECT DISTINCT lo, hi FROM charges)
)
SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS low, lo + bin * (hi - lo) / 20 AS high,
       (SELECT count(*) FROM charges WHERE {_bin_index_sql(20)} = bin) AS row_count
FROM bins"""

_SUBSCRIBER_VALUES = union_all(
    ["gender", "senior_citizen", "contract_kind"],
    "SELECT '{0}' AS column_name, {0} AS category FROM subscribers",
)

SUBSCRIBER_VALUE_COUNTS = f"""
SELECT column_name, category, count(*) AS row_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) AS place
FROM ({_SUBSCRIBER_VALUES}) WHERE category IS NOT NULL GROUP BY column_name, category"""

CHURN_SHARE_BY_STATE = """
SELECT state, churn, count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY state))::BIGINT AS state_rows,
       row_count / state_rows AS share
FROM call_usage GROUP BY state, churn"""

USAGE_SUMMARY_BY_CHURN = f"""{_MEASURES}
SELECT churn, measure, count(x) AS value_count, count(*) - count(x) AS missing_count, avg(x) AS mean,
       stddev_samp(x) AS stddev, min(x) AS min_value, max(x) AS max_value
FROM measures GROUP BY churn, measure"""

USAGE_HISTOGRAMS_BY_CHURN = f"""{_MEASURES}, ranged AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM measures WHERE isfinite(x)
)
SELECT measure, bin, churn, lo + (bin - 1) * (hi - lo) / 10 AS low, lo + bin * (hi - lo) / 10 AS high,
       count(*) AS row_count
FROM (SELECT *, {_bin_index_sql(10)} AS bin FROM ranged) GROUP BY ALL"""

CHURN_MEASURE_AUC = f"""{_MEASURES}, ranked AS (
    SELECT measure, churn,
           rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS midrank
    FROM measures WHERE churn IN ('yes', 'no') AND x IS NOT NULL
)
SELECT measure, count(*) FILTER (churn = 'yes') AS positives, count(*) FILTER (churn = 'no') AS negatives,
       (sum(midrank) FILTER (churn = 'yes') - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM (SELECT unnest({list(USAGE_MEASURES)}) AS measure) LEFT JOIN ranked USING (measure) GROUP BY measure"""

CHURN_ROC_CURVE = f"""{_MEASURES}, scored AS (
    SELECT x::FLOAT AS score, churn, row_number() OVER (ORDER BY x DESC) AS place
    FROM measures WHERE measure = 'total_day_minutes' AND churn IN ('yes', 'no') AND x IS NOT NULL
), steps AS (
    SELECT unnest(range(1, 101))::INT AS step, count(*) AS row_count FROM scored
)
SELECT step, row_count, cut.score AS threshold,
       (SELECT avg((s.score >= cut.score)::INT) FROM scored s WHERE s.churn = 'yes') AS true_positive_rate,
       (SELECT avg((s.score >= cut.score)::INT) FROM scored s WHERE s.churn = 'no') AS false_positive_rate
FROM steps JOIN scored cut ON place = (step * row_count + 99) // 100"""

USAGE_MEASURE_CORRELATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS row_count,
               CASE WHEN count(DISTINCT {a}) > 1 AND count(DISTINCT {b}) > 1 THEN corr({a}, {b}) END AS correlation
        FROM call_usage WHERE NOT regexp_matches({a}::VARCHAR || {b}::VARCHAR, 'nan|inf')"""
    for a, b in combinations(sorted(USAGE_MEASURES), 2)
)
