"""Corpus queries in DuckDB SQL, written for plainness rather than scale. The tests compare the two."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DEDUPLICATED_LINES = r"""
WITH lines AS (
    SELECT doc_id, unnest(split) AS line, generate_subscripts(split, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS split FROM documents)
), runs AS (
    SELECT doc_id, place, list(if(regexp_matches(line, '[^\x20\x09-\x0D]'), line, '')) OVER three AS run
    FROM lines WINDOW three AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, place FROM runs WHERE len(run) = 3 AND run != ['', '', '']
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
), covered AS (
    SELECT DISTINCT doc_id, place + unnest([0, 1, 2]) AS place, true AS removed FROM repeats
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
           count(*) AS n_lines, count(removed) AS n_removed
    FROM lines LEFT JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), urls AS (
    SELECT page_id, {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

# DuckDB has no CRC-32, so here the documents must already have their column held_out.
UNIGRAM_SCORES = rf"""
WITH tokens AS (
    SELECT doc_id, held_out,
           unnest(regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') || [' end']) AS token
    FROM documents
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, any_value(n) AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (n + 0.1::DOUBLE * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out"""
