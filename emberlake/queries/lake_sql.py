"""DuckDB SQL that computes the expected results of the end-to-end pipeline runs."""

from emberlake.queries.inputs_sql import (
    CORRECTIONS,
    GATE_FAILURES,
    LATEST_STAR,
    PARSED_RECORDS,
    RANKED,
    GATE_RESULTS,
    star,
)

MEDALLION_PIPELINE = f"""
WITH {PARSED_RECORDS},
verdicts AS (
    SELECT dataset, snapshot_date, count(*) FILTER (kept) AS kept_rows,
           list_has_all(exports.names, ['iso_code', 'co2', 'population']) AS feeds_gold,
           CASE WHEN list_unique(exports.names) < len(exports.names) THEN 'distinct_columns'
                WHEN NOT list_has_all(exports.names, ['country', 'year']) THEN 'required_columns'
                WHEN bool_or(too_long) THEN 'long_record' {GATE_FAILURES} END AS refusal
    FROM exports LEFT JOIN parsed USING (dataset, snapshot_date)
    WHERE dataset = 'emissions' GROUP BY dataset, snapshot_date, exports.names
),
cleaned AS (
    SELECT parsed.* FROM parsed JOIN verdicts USING (dataset, snapshot_date)
    WHERE kept AND refusal IS NULL AND feeds_gold
),
{star("cleaned", "co2")}
SELECT snapshot_date,
       CASE WHEN refusal IS NOT NULL THEN 'bronze' WHEN feeds_gold THEN 'gold' ELSE 'silver' END AS reached,
       CASE WHEN reached = 'silver' THEN 'required_columns' ELSE refusal END AS failed_check,
       CASE WHEN refusal IS NULL THEN kept_rows ELSE 0 END AS silver_rows,
       (SELECT count(*) FROM fact WHERE fact.snapshot_date = verdicts.snapshot_date) AS fact_rows
FROM verdicts
"""

_GOLD_INPUT_CTES = f"""{PARSED_RECORDS},
passing AS (
    SELECT dataset, snapshot_date FROM parsed
    WHERE dataset = 'emissions' AND list_unique(names) = len(names)
      AND list_has_all(names, ['iso_code', 'co2', 'population'])
    GROUP BY ALL HAVING NOT bool_or(too_long) AND CASE {GATE_FAILURES} END IS NULL
),
cleaned AS (SELECT * FROM parsed SEMI JOIN passing USING (dataset, snapshot_date) WHERE kept),
{star("cleaned", "population, co2")}"""

LAKE_END_TO_END = f"""
WITH {_GOLD_INPUT_CTES}, {RANKED}
SELECT snapshot_date, CAST(year AS BIGINT) AS year, country_sk, iso_code AS country_id, country, total_co2, rank
FROM ranked JOIN members USING (snapshot_date, country_sk) WHERE rank <= 10
"""

FACT_LINEAGE = f"""
WITH {_GOLD_INPUT_CTES}
SELECT snapshot_date, country_sk, CAST(year AS BIGINT) AS year, co2, file_id, file_name, record_number
FROM cleaned LEFT JOIN members USING (snapshot_date, iso_code)
"""

LAKE_RESTART_AFTER_STOP = f"""
WITH {GATE_RESULTS}, {star("published", "co2")}
SELECT snapshot_date, CAST(year AS BIGINT) AS year, count(*) AS fact_rows, coalesce(sum(co2), 0) AS total_co2
FROM fact GROUP BY ALL
"""

SNAPSHOT_CONCURRENT_PUBLISH = f"""
WITH {LATEST_STAR}
SELECT unnest(['dim_country_rewritten', 'fact_emissions_rewritten', 'published', 'published_but_opened_earlier'])
       AS moment,
       CAST(unnest([1, 1, 2, 1]) AS BIGINT) * nullif(sign(member_count), 0) AS dimension_run,
       CAST(unnest([1, 1, 2, 1]) AS BIGINT) AS fact_run, *
FROM (
    SELECT count(DISTINCT country_sk) AS member_count, CAST(0 AS BIGINT) AS unmatched_keys, count(*) AS fact_rows,
           coalesce(sum(co2), 0) AS total_co2
    FROM fact
)
"""

# Unreferenced folders: the replaced dimension and fact, the aborted dimension, and all compacted months but the latest.
LAKE_MAINTENANCE = f"""
WITH {LATEST_STAR}, {CORRECTIONS},
merged AS (
    SELECT CASE WHEN count(*) > 2 THEN count(*) - 1 ELSE 0 END AS months
    FROM (SELECT DISTINCT date_trunc('month', issued_at) FROM emission_corrections)
),
tables AS (
    SELECT 'fact_emissions' AS table_name, count(*) AS row_count, coalesce(sum(co2), 0) AS total_co2,
           [3, 3, 0] AS unused
    FROM fact
    UNION ALL
    SELECT 'corrected_figures', count(*), coalesce(sum(co2), 0), [0, (SELECT months FROM merged), 0]
    FROM winners WHERE change_kind = 'upsert'
)
SELECT table_name, unnest(['before', 'within_grace', 'after_grace']) AS moment, row_count, total_co2,
       unnest(unused) AS unused_folders
FROM tables
"""
