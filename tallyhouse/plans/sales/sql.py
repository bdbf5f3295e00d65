"""The sales reports in DuckDB SQL, written for plainness rather than scale. The tests compare the two."""

from tallyhouse.plans.sql import union_all, number, profile_sections, side

_TEXTS = (
    "codigo",
    "material",
    "color",
    "item",
    "marca",
    "almacen",
    "boleta",
    "cliente",
)
_ONE_HOT = ("codigo", "material", "color", "item", "boleta", "marca")
_GROUPINGS = ("almacen", "marca", "item", "material")

_KEPT_COLUMNS = f"""line_id, {", ".join(_TEXTS)}, {number("pares", "FLOAT")} AS pares,
       {number("t_cajas", "FLOAT")} AS total_cajas, {number("pago_usd", "FLOAT")} AS pago"""

CLEAN_LINES = f"""
SELECT * FROM (SELECT {_KEPT_COLUMNS} FROM shoe_ledger)
WHERE {" AND ".join(f"{name} != ''" for name in _TEXTS)}
  AND NOT isnan(pares) AND NOT isnan(total_cajas) AND NOT isnan(pago)"""

_CLEAN = f"WITH clean AS MATERIALIZED (SELECT *, {side('line_id')} AS side FROM ({CLEAN_LINES}))"

_INDEX = f"""{_CLEAN}, cells AS (
    {union_all([*_ONE_HOT, "cliente"], "SELECT line_id, side, '{0}' AS column_name, {0} AS category FROM clean")}
), numbering AS (
    SELECT column_name, category, count(*) AS training_count,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1 AS category_index
    FROM cells WHERE side = 'training' GROUP BY column_name, category
), known_clients AS (
    SELECT category AS cliente, training_count, category_index,
           row_number() OVER (ORDER BY training_count DESC, category_index::VARCHAR) - 1 AS code
    FROM numbering WHERE column_name = 'cliente'
), clients AS (
    SELECT cliente, coalesce(training_count, 0) AS training_count,
           coalesce(category_index, count(code) OVER ()) AS client_index,
           coalesce(code, count(code) OVER ()) AS client_code
    FROM (SELECT DISTINCT cliente FROM clean) LEFT JOIN known_clients USING (cliente)
)"""

_POINTS = f"""{_CLEAN}, points AS MATERIALIZED (
    SELECT *, pares::DOUBLE AS x, total_cajas::DOUBLE AS y, pago::DOUBLE AS z FROM clean
)"""


def _capped_index_sql(name: str) -> str:
    kept = f"FROM numbering WHERE column_name = '{name}' AND category_index < 100"
    return f"coalesce((SELECT category_index {kept} AND category = {name}), (SELECT count(*) {kept}))::INT"


def _nearest_centroid_cte(step: int) -> str:
    return f"""nearest_{step} AS (
    SELECT *, list_min(distances) AS squared_distance, list_position(distances, list_min(distances)) - 1 AS segment
    FROM (SELECT line_id, x, y, z, [pow(x - c[1], 2) + pow(y - c[2], 2) + pow(z - c[3], 2) FOR c IN known] AS distances
          FROM (SELECT *, (SELECT list(centre ORDER BY segment) FROM centres_{step}) AS known FROM points))
)"""


def _update_centroids_cte(step: int) -> str:
    return f"""centres_{step + 1} AS MATERIALIZED (
    SELECT segment, coalesce(mean, centre) AS centre FROM centres_{step}
    LEFT JOIN (SELECT segment, [avg(x), avg(y), avg(z)] AS mean FROM nearest_{step} GROUP BY segment) USING (segment)
)"""


# Twenty k-means iterations, unrolled. They end in the tables centres_20 and nearest_20.
WARM_START_STEPS = f"""{_POINTS}, centres_0 AS (
    SELECT unnest(range(5))::INT AS segment,
           unnest([[1, 0.1, 20], [2, 0.2, 100], [6, 0.5, 300], [24, 2, 1000], [60, 5, 3000]]::DOUBLE[][]) AS centre
), {", ".join(f"{_nearest_centroid_cte(step)}, {_update_centroids_cte(step)}" for step in range(20))}, {_nearest_centroid_cte(20)}"""

LEDGER_KMEANS_WARM_START = f"""{WARM_START_STEPS}
SELECT segment, centre[1] AS pares, centre[2] AS total_cajas, centre[3] AS pago, count(line_id) AS line_count,
       coalesce(sum(squared_distance), 0) AS cost
FROM centres_20 LEFT JOIN nearest_20 USING (segment) GROUP BY segment, centre"""

LEDGER_PREVIEW = f"{CLEAN_LINES} ORDER BY line_id LIMIT 20"

TOP_LEDGER_LINES = f"""
SELECT row_number() OVER (ORDER BY {number("total_usd", "FLOAT")} DESC NULLS LAST, line_id)::INT AS place,
       {_KEPT_COLUMNS}
FROM shoe_ledger QUALIFY place <= 10"""

_CHECKED_CELLS = union_all(
    [*_TEXTS, "pares", "t_cajas", "pago_usd"],
    "SELECT line_id, '{0}' AS column_name, {0} AS raw_value FROM shoe_ledger",
)

LEDGER_REJECTED_LINES = f"""
SELECT line_id, column_name,
       CASE WHEN coalesce(raw_value, '') = '' THEN 'missing'
            WHEN column_name IN {_TEXTS} THEN NULL
            WHEN {number("raw_value")} IS NULL THEN 'unreadable'
            WHEN isnan({number("raw_value")}) THEN 'nan' END AS reason,
       raw_value
FROM ({_CHECKED_CELLS}) WHERE reason IS NOT NULL"""

LEDGER_PROFILE = f"""{_CLEAN}
SELECT 'rows' AS section, NULL::VARCHAR AS column_name, 'all' AS item, count(*)::DOUBLE AS figure FROM shoe_ledger
UNION ALL SELECT 'rows', NULL, 'clean', count(*) FROM clean
UNION ALL {profile_sections("clean", [name for name in _TEXTS if name != "item"], ["total_cajas", "pares", "pago"])}"""

TOP_PRODUCTS_PER_WAREHOUSE = f"""{_CLEAN}
SELECT almacen, row_number() OVER (PARTITION BY almacen ORDER BY sum(pares) DESC, codigo)::INT AS place, codigo,
       count(*) AS line_count, sum(pares) AS total_pairs, sum(pago) AS total_payment
FROM clean GROUP BY almacen, codigo QUALIFY place <= 10"""

CLIENT_PURCHASE_PROFILE = f"""{_CLEAN}
SELECT cliente, count(*) AS line_count, count(DISTINCT boleta) AS receipt_count, sum(pares) AS total_pairs,
       sum(pago) AS total_payment, first(marca ORDER BY brand_lines DESC, marca) AS top_brand
FROM (SELECT *, count(*) OVER (PARTITION BY cliente, marca) AS brand_lines FROM clean) GROUP BY cliente"""

LEDGER_CATEGORY_INDEX = f"{_INDEX} SELECT * FROM numbering"

CLIENT_ORDINAL_CODE = f"{_INDEX} SELECT * FROM clients"

LEDGER_UNSEEN_CATEGORIES = f"""{_INDEX}
SELECT column_name, count(DISTINCT category_index) AS training_categories,
       count(*) FILTER (side = 'test') AS test_lines, count(category) FILTER (category_index IS NULL) AS unseen_lines,
       count(DISTINCT category) FILTER (category_index IS NULL) AS unseen_categories,
       unseen_lines / nullif(test_lines, 0) AS unseen_share
FROM (SELECT unnest({[*_ONE_HOT, "cliente"]}) AS column_name)
LEFT JOIN cells USING (column_name) LEFT JOIN numbering USING (column_name, category)
GROUP BY column_name"""

LEDGER_CAPPED_ENCODING = f"""{_INDEX}
SELECT line_id, side, {_capped_index_sql("codigo")} AS codigo_index, {_capped_index_sql("boleta")} AS boleta_index,
       {_capped_index_sql("cliente")} AS cliente_index
FROM clean"""

LEDGER_FEATURE_VECTORS = f"""{_INDEX}, one_hot AS (
    SELECT column_name, category,
           row_number() OVER (ORDER BY list_position({list(_ONE_HOT)}, column_name), category_index) - 1 AS slot
    FROM numbering WHERE column_name != 'cliente'
), vector AS (
    SELECT line_id, side, slot, 1::DOUBLE AS entry FROM cells JOIN one_hot USING (column_name, category)
    UNION ALL
    SELECT line_id, side, (SELECT count(*) FROM one_hot) + unnest(range(4)),
           unnest([client_code::DOUBLE, pares, total_cajas, pago])
    FROM clean JOIN clients USING (cliente)
)
SELECT line_id, side, max(slot) + 1 AS width, coalesce(list(slot ORDER BY slot) FILTER (entry != 0), []) AS slots,
       coalesce(list(entry ORDER BY slot) FILTER (entry != 0), []) AS entries
FROM vector GROUP BY line_id, side"""

LEDGER_GROUPING_SILHOUETTE = f"""{_POINTS}, members AS (
    {union_all(_GROUPINGS, "SELECT line_id, '{0}' AS column_name, {0} AS category, x, y, z FROM points")}
), groups AS (
    SELECT column_name, category, count(*) AS n, avg(x) AS mx, avg(y) AS my, avg(z) AS mz,
           var_pop(x) + var_pop(y) + var_pop(z) AS spread
    FROM members GROUP BY ALL
), distances AS (
    SELECT column_name, line_id, n, m.category = g.category AS own,
           pow(x - mx, 2) + pow(y - my, 2) + pow(z - mz, 2) + spread AS distance
    FROM members m JOIN groups g USING (column_name)
), scores AS (
    SELECT column_name, line_id, count(*) AS group_count, max(distance * n / (n - 1)) FILTER (own AND n > 1) AS a,
           min(distance) FILTER (NOT own) AS b
    FROM distances GROUP BY ALL
)
SELECT column_name, coalesce(max(group_count), 0) AS group_count, count(line_id) AS line_count,
       avg(CASE WHEN a != b THEN (b - a) / greatest(a, b) ELSE 0 END) FILTER (b IS NOT NULL) AS silhouette
FROM (SELECT unnest({list(_GROUPINGS)}) AS column_name) LEFT JOIN scores USING (column_name) GROUP BY column_name"""
