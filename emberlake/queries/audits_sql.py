"""DuckDB reference SQL for the audit queries."""

from emberlake.queries.inputs_sql import LATEST_TOTALS, MEASURES, SILVER

GRAIN_DUPLICATES = f"""
WITH {SILVER},
copies AS (
    SELECT *, row_number() OVER (
        PARTITION BY snapshot_date, country, year, iso_code, continent, {", ".join(MEASURES)}
    ) AS copy
    FROM silver
)
SELECT snapshot_date, country, year, count(*) AS row_count, count(*) FILTER (copy = 1) AS distinct_rows,
       coalesce(sum(co2) FILTER (copy > 1), 0) AS repeated_co2, count(DISTINCT population) > 1 AS population_conflict
FROM copies GROUP BY ALL HAVING count(*) > 1
"""

CODE_CONFLICTS = f"""
WITH {SILVER}
SELECT snapshot_date, iso_code, count(DISTINCT (country, continent)) AS member_count,
       min(country) AS first_name, max(country) AS last_name, count(*) AS silver_rows,
       silver_rows * (member_count - 1) AS extra_fact_rows, coalesce(sum(co2), 0) * (member_count - 1) AS extra_co2
FROM silver WHERE iso_code IS NOT NULL GROUP BY snapshot_date, iso_code HAVING member_count > 1
"""

WORLD_TOTAL_RECONCILIATION = f"""
WITH {SILVER}
SELECT snapshot_date, year, sum(co2) FILTER (iso_code IS NOT NULL) AS coded_co2,
       sum(co2) FILTER (iso_code IS NULL AND country = 'World') AS world_co2,
       sum(co2) FILTER (iso_code IS NULL AND country <> 'World') AS other_co2,
       world_co2 / nullif(coded_co2, 0) AS world_ratio, sum(co2) / nullif(coded_co2, 0) AS overcount_ratio
FROM silver GROUP BY snapshot_date, year
"""

MEASURE_PROFILE = f"""
WITH {SILVER}
SELECT snapshot_date, measure, count(value) AS filled_rows, count(*) - count(value) AS null_rows,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, stddev_samp(value) AS std_dev,
       min(year) FILTER (value IS NOT NULL) AS first_year, max(year) FILTER (value IS NOT NULL) AS last_year,
       count(DISTINCT iso_code) FILTER (value IS NOT NULL) AS code_count
FROM silver UNPIVOT INCLUDE NULLS (value FOR measure IN ({", ".join(MEASURES)})) GROUP BY ALL
"""

MISSING_CODE_REPAIR = """
WITH named AS (SELECT *, nfc_normalize(lower(trim(country, ' '))) AS name FROM emissions_panel),
uncoded AS (SELECT snapshot_date, country, name, count(*) AS row_count FROM named WHERE iso_code IS NULL GROUP BY ALL),
codes AS (SELECT DISTINCT snapshot_date, name, iso_code FROM named WHERE iso_code IS NOT NULL)
SELECT snapshot_date, country, row_count, count(iso_code) AS candidate_count,
       CASE WHEN count(iso_code) = 1 THEN min(iso_code) END AS proposed_code
FROM uncoded LEFT JOIN codes USING (snapshot_date, name) GROUP BY ALL
"""

EMISSION_SPIKES = f"""
WITH {LATEST_TOTALS},
judged AS (
    SELECT *, median(total_co2) OVER neighbours AS neighbour_median FROM totals
    WINDOW neighbours AS (
        PARTITION BY iso_code ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING EXCLUDE CURRENT ROW
    )
    QUALIFY count(*) OVER neighbours >= 3
)
SELECT *, CASE WHEN total_co2 > 3 * neighbour_median THEN 'high' WHEN neighbour_median > 3 * total_co2 THEN 'low' END
          AS direction
FROM judged WHERE direction IS NOT NULL AND neighbour_median > 0
"""
