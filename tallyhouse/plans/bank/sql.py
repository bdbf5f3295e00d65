"""The bank reports in DuckDB SQL, written for plainness rather than scale. The tests compare the two."""

from tallyhouse.plans.sql import (
    hash_bucket,
    parse_date,
    union_all,
    number,
    profile_sections,
    side,
)

_DISTRICT_FIGURES = (
    "average_salary",
    "entrepreneurs",
    "inhabitants",
    "urbanisation",
    "unemployment",
    "crimes",
)
_MEASURES = ("transaction_count", "total_amount", *_DISTRICT_FIGURES)

_LABELS = """
    CASE l.status WHEN 'A' THEN 'Excelente candidato' WHEN 'B' THEN 'Inconfiable' WHEN 'C' THEN 'Confiable'
                  WHEN 'D' THEN 'Dudoso' ELSE 'No se presto' END AS reliability,
    CASE a.frequency WHEN 'POPLATEK MESICNE' THEN 'Uso mensual' WHEN 'POPLATEK TYDNE' THEN 'Uso semanal'
                     WHEN 'POPLATEK PO OBRATU' THEN 'Frecuente' END AS usage"""

_PROFILE = f"""
WITH pairings AS (
    SELECT t.account_id, {number("t.amount")} AS amount, t.delivery_no, {_LABELS},
           a3 AS region, a11 AS average_salary, a14 AS entrepreneurs, a4 AS inhabitants, a10 AS urbanisation,
           a13 AS unemployment, a16 AS crimes
    FROM bank_transactions t
    JOIN bank_accounts a USING (account_id)
    LEFT JOIN bank_loans l USING (account_id)
    LEFT JOIN bank_districts ON a1 = district_id
), profile AS (
    SELECT account_id, count(*) AS transaction_count, sum(amount) AS total_amount,
           * EXCLUDE (account_id, amount, delivery_no)
    FROM pairings GROUP BY ALL
)"""

_MODEL_INPUT = f"""{_PROFILE}, typed AS (
    SELECT account_id, {number("account_id")} AS account_number, transaction_count::DOUBLE AS transaction_count,
           total_amount, reliability, usage, region,
           {", ".join(f"{number(name)} AS {name}" for name in _DISTRICT_FIGURES)}
    FROM profile
), model_input AS (
    SELECT * FROM typed
    WHERE usage IS NOT NULL AND region IS NOT NULL AND NOT isnan(account_number + {" + ".join(_MEASURES)})
), split AS (
    SELECT *, {side("account_id")} AS side FROM model_input
), label_counts AS (
    SELECT reliability, count(*) FILTER (side = 'training') AS training_rows,
           count(*) FILTER (side = 'test') AS test_rows
    FROM split GROUP BY reliability
), labels AS (
    SELECT *, CASE WHEN training_rows > 0
                   THEN row_number() OVER (ORDER BY training_rows DESC, reliability) - 1 END::INT AS label_index
    FROM label_counts
)"""


def _categories_sql(name: str, rows: str) -> str:
    counts = f"SELECT {name}, count(*) AS n FROM {rows} GROUP BY {name}"
    return (
        f"(SELECT coalesce(list({name} ORDER BY n DESC, {name}), []) FROM ({counts}))"
    )


def _join_coverage_sql(source: str, key: str, target: str, target_key: str) -> str:
    return f"""
        SELECT '{source}_{target}' AS link, count(*) AS source_rows, count(*) FILTER (key IS NULL) AS null_rows,
               count(*) FILTER (matched) AS matched_rows, count(key) FILTER (NOT matched) AS orphan_rows,
               count(DISTINCT key) FILTER (NOT matched) AS orphan_keys
        FROM (SELECT {key} AS key, EXISTS (FROM bank_{target} t WHERE t.{target_key} = s.{key}) AS matched
              FROM bank_{source} s)"""


def _count_and_total_sql(kind: str) -> str:
    rows = f"FROM bank_{kind}s x WHERE x.account_id = a.account_id"
    return f"(SELECT count(*) {rows}) AS {kind}_count, (SELECT sum({number('amount')}) {rows}) AS {kind}_total"


ACCOUNT_PROFILE_WIDE = f"{_PROFILE} SELECT * FROM profile"

ACCOUNT_MODEL_INPUT = f"{_MODEL_INPUT} SELECT * FROM model_input"

BORROWER_COHORTS = f"""{_PROFILE}
SELECT CASE reliability WHEN 'No se presto' THEN 'non_borrower' ELSE 'borrower' END AS cohort,
       account_id, reliability, transaction_count, total_amount, usage, region
FROM profile"""

ACCOUNT_PROFILE_MERGE = f"""{_PROFILE}
SELECT account_id, reliability, count(*) AS transaction_count, sum(amount) AS total_amount,
       count(*) FILTER (delivery_no < newest) AS previous_count,
       CASE previous_count WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS outcome
FROM (SELECT *, (SELECT max(delivery_no) FROM bank_transactions) AS newest FROM pairings)
GROUP BY account_id, reliability"""

ACCOUNT_AUDIT = f"""{_MODEL_INPUT}
SELECT 'rows' AS section, NULL::VARCHAR AS column_name, 'all' AS item, count(*)::DOUBLE AS figure FROM profile
UNION ALL SELECT 'rows', NULL, 'clean', count(*) FROM model_input
UNION ALL SELECT 'rows', NULL, 'non_borrowers', count(*) FROM profile WHERE reliability = 'No se presto'
UNION ALL SELECT 'rows', NULL, 'borrowers', count(*) FROM profile WHERE reliability != 'No se presto'
UNION ALL {profile_sections("model_input", ["account_id", "reliability", "usage", "region"], _MEASURES)}"""

_TEXT_GAPS = union_all(
    ["account_id", "reliability", "usage", "region"],
    "SELECT account_id, reliability, '{0}' AS column_name, {0} IS NULL AS missing FROM typed",
)
_NUMBER_GAPS = union_all(
    ["account_number", *_MEASURES],
    "SELECT account_id, reliability, '{0}', coalesce(isnan({0}), true) FROM typed",
)

ACCOUNT_CLEANING_LOSS = f"""{_MODEL_INPUT}, gaps AS (
    SELECT *, sum(missing::INT) OVER (PARTITION BY account_id, reliability) AS row_gaps
    FROM ({_TEXT_GAPS} UNION ALL {_NUMBER_GAPS})
)
SELECT column_name, count(missing) AS row_count, count(*) FILTER (missing) AS missing_rows,
       count(*) FILTER (missing AND row_gaps = 1) AS sole_cause_rows
FROM (SELECT unnest({["account_id", "reliability", "usage", "region", "account_number", *_MEASURES]}) AS column_name)
LEFT JOIN gaps USING (column_name) GROUP BY column_name"""

TOP_ACCOUNTS_BY_AMOUNT = f"""{_PROFILE}
SELECT row_number() OVER (ORDER BY total_amount DESC NULLS LAST, account_id, reliability)::INT AS place,
       account_id, reliability, transaction_count, total_amount, usage, region
FROM profile QUALIFY place <= 10"""

REGION_RELIABILITY_SUMMARY = f"""{_PROFILE}
SELECT region, reliability, count(*) AS account_count,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS region_share,
       sum(transaction_count)::BIGINT AS transaction_count, sum(total_amount) AS total_amount,
       avg(total_amount) AS mean_amount
FROM profile GROUP BY region, reliability"""

LOAN_FANOUT_AUDIT = f"""
WITH loans AS (
    SELECT account_id, count(*) AS loan_count,
           count(DISTINCT CASE WHEN status IN ('A', 'B', 'C', 'D') THEN status ELSE 'other' END) AS label_count
    FROM bank_loans GROUP BY account_id
), activity AS (
    SELECT account_id, count(*) AS transaction_count, sum({number("amount")}) AS total_amount
    FROM bank_transactions GROUP BY account_id
)
SELECT *, transaction_count * (loan_count - 1) AS excess_count, total_amount * (loan_count - 1) AS excess_amount
FROM loans JOIN activity USING (account_id)
WHERE loan_count > 1 AND account_id IN (SELECT account_id FROM bank_accounts)"""

BANK_ORPHAN_REPORT = "\nUNION ALL".join(
    [
        _join_coverage_sql("transactions", "account_id", "accounts", "account_id"),
        _join_coverage_sql("loans", "account_id", "accounts", "account_id"),
        _join_coverage_sql("orders", "account_id", "accounts", "account_id"),
        _join_coverage_sql("dispositions", "account_id", "accounts", "account_id"),
        _join_coverage_sql("accounts", "account_id", "transactions", "account_id"),
        _join_coverage_sql("accounts", "district_id", "districts", "a1"),
        _join_coverage_sql("dispositions", "holder_id", "holders", "holder_id"),
        _join_coverage_sql("cards", "disp_id", "dispositions", "disp_id"),
    ]
)

ACCOUNT_HOLDINGS_PROFILE = f"""
SELECT account_id, a3 AS region, {", ".join(map(_count_and_total_sql, ["transaction", "loan", "order"]))},
       (SELECT count(DISTINCT holder_id) FROM bank_dispositions d JOIN bank_holders USING (holder_id)
        WHERE d.account_id = a.account_id) AS holder_count,
       (SELECT count(*) FROM bank_dispositions d JOIN bank_cards USING (disp_id)
        WHERE d.account_id = a.account_id) AS card_count
FROM bank_accounts a LEFT JOIN bank_districts ON a1 = district_id"""

ACCOUNT_TOTALS_DEDUPLICATED = f"""
WITH versions AS (
    SELECT account_id, {number("amount")} AS value,
           row_number() OVER (PARTITION BY trans_id
                              ORDER BY delivery_no DESC, value DESC NULLS LAST, account_id DESC NULLS LAST) = 1 AS kept
    FROM bank_transactions
)
SELECT account_id, count(*) FILTER (kept) AS transaction_count, sum(value) FILTER (kept) AS total_amount,
       count(*) AS delivered_rows
FROM versions JOIN bank_accounts USING (account_id) GROUP BY account_id HAVING bool_or(kept)"""

ACCOUNT_NET_FLOW = f"""
SELECT account_id, coalesce(sum(value) FILTER (direction = 'credit'), 0) AS credit_total,
       coalesce(sum(value) FILTER (direction = 'debit'), 0) AS debit_total,
       count(*) - count(value) FILTER (direction IN ('credit', 'debit')) AS uncounted_rows,
       credit_total - debit_total AS net_flow
FROM (SELECT *, nullif({number("amount")}, 'NaN') AS value FROM bank_transactions)
JOIN bank_accounts USING (account_id) GROUP BY account_id"""

STANDING_ORDERS_SORTED = """
SELECT row_number() OVER (ORDER BY account_id NULLS FIRST, order_id) AS place, * FROM bank_orders"""

ACCOUNT_SPLIT = f"{_MODEL_INPUT} SELECT account_id, reliability, {hash_bucket('account_id')} AS bucket, side FROM split"

RELIABILITY_LABEL_INDEX = f"{_MODEL_INPUT} SELECT * FROM labels"

ACCOUNT_ONE_HOT = f"""{_MODEL_INPUT}
SELECT account_id, reliability,
       list_position(usages, usage) - 1 AS usage_index, [(u = usage)::DOUBLE FOR u IN usages[:-2]] AS usage_vector,
       list_position(regions, region) - 1 AS region_index, [(r = region)::DOUBLE FOR r IN regions[:-2]] AS region_vector
FROM (SELECT *, {_categories_sql("usage", "split")} AS usages, {_categories_sql("region", "split")} AS regions FROM split)"""

ACCOUNT_FEATURE_VECTORS = f"""{_MODEL_INPUT}, training AS (SELECT * FROM split WHERE side = 'training')
SELECT account_id, reliability, side,
       [(u = usage)::DOUBLE FOR u IN usages] || [(r = region)::DOUBLE FOR r IN regions]
       || [account_number, {", ".join(_MEASURES)}] AS features
FROM (SELECT *, {_categories_sql("usage", "training")} AS usages, {_categories_sql("region", "training")} AS regions
      FROM split)"""

RELIABILITY_BASELINE_AUC = f"""{_MODEL_INPUT}, classed AS (
    SELECT side, usage, region, label_index FROM split JOIN labels USING (reliability)
), lookup AS (
    SELECT usage, region, label_index AS predicted FROM classed WHERE side = 'training' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY usage, region ORDER BY count(*) DESC, label_index) = 1
), tried AS (
    SELECT label_index, coalesce(predicted, 0) AS predicted
    FROM classed LEFT JOIN lookup USING (usage, region) WHERE side = 'test'
)
SELECT count(label_index) AS scored_rows, count(*) - count(label_index) AS skipped_rows,
       avg((predicted = label_index)::INT) AS accuracy,
       avg((SELECT avg((sign(tried.predicted - n.predicted) + 1) / 2) FROM tried n WHERE n.label_index = 0))
           FILTER (label_index > 0) AS auc
FROM tried"""

ACCOUNT_PROFILE_PUBLISHING = f"""{_PROFILE}, earlier AS (
    SELECT account_id, count(*) AS transaction_count, sum(amount) AS total_amount,
           * EXCLUDE (account_id, amount, delivery_no)
    FROM pairings WHERE delivery_no < (SELECT max(delivery_no) FROM bank_transactions) GROUP BY ALL
)
SELECT 'delivered' AS reading, * FROM profile
UNION ALL BY NAME SELECT 'redefined' AS reading, * FROM earlier
UNION ALL BY NAME SELECT 'defined' AS reading, * EXCLUDE ({", ".join(_DISTRICT_FIGURES[2:])}) FROM earlier"""

LOAN_PRIOR_ACTIVITY = f"""
WITH pairs AS (
    SELECT loan_id, account_id, granted_on, {_LABELS}, a3 AS region, trans_id, {number("t.amount")} AS moved,
           {parse_date("booked_on")} < {parse_date("granted_on")} AS is_prior
    FROM bank_loans l
    JOIN bank_accounts a USING (account_id)
    LEFT JOIN bank_transactions t USING (account_id)
    LEFT JOIN bank_districts ON a1 = district_id
)
SELECT loan_id, account_id, granted_on, reliability, usage, region,
       count(*) FILTER (is_prior) AS prior_count, sum(moved) FILTER (is_prior) AS prior_amount,
       count(*) FILTER (NOT is_prior) AS later_count, count(trans_id) FILTER (is_prior IS NULL) AS undated_count
FROM pairs GROUP BY ALL"""
