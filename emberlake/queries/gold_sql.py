"""DuckDB reference SQL for the Gold queries."""

from emberlake.queries.inputs_sql import ALL_STARS, LATEST_STAR, MEASURES, known

DIM_COUNTRY = f"WITH {LATEST_STAR} SELECT iso_code AS country_id, country, continent, country_sk FROM members"

FACT_EMISSIONS = f"WITH {LATEST_STAR} SELECT * EXCLUDE (snapshot_date) FROM fact"

AGG_GLOBAL_EMISSIONS_BY_YEAR = f"""
WITH {LATEST_STAR}
SELECT year, round_even(coalesce(sum(co2), 0) * 1e2, 0) / 1e2 AS total_co2,
       round_even(avg(co2) * 1e4, 0) / 1e4 AS avg_co2, count(DISTINCT country_sk) AS country_count
FROM fact GROUP BY year
"""

AGG_TOP_EMITTERS_BY_YEAR = f"WITH {LATEST_STAR} SELECT year, country_sk, total_co2, rank FROM ranked WHERE rank <= 10"

AGG_EMISSIONS_PER_CAPITA = f"""
WITH {LATEST_STAR}
SELECT year, country_sk, round_even(total_co2 / population * 1e6, 0) / 1e6 AS co2_per_capita
FROM ranked WHERE population > 0
"""

COUNTRY_YEAR_RANKING = f"WITH {LATEST_STAR} SELECT year, country_sk, total_co2, population, rank FROM ranked"

FACT_MEASURES_LONG = f"""
WITH {LATEST_STAR}
SELECT country_sk, year, measure,
       CASE WHEN measure IN ('population', 'gdp') THEN avg(value) ELSE sum(value) END AS amount, count(*) AS value_count
FROM fact UNPIVOT (value FOR measure IN ({", ".join(MEASURES)}))
WHERE country_sk IS NOT NULL GROUP BY country_sk, year, measure
"""

GOLD_BUILD = f"""
SELECT 'dim_country' AS table_name, count(*) AS row_count, CAST(coalesce(sum(country_sk), 0) AS DOUBLE) AS value_sum
FROM ({DIM_COUNTRY})
UNION ALL SELECT 'fact_emissions', count(*), coalesce(sum(co2), 0) FROM ({FACT_EMISSIONS})
UNION ALL SELECT 'agg_global_emissions_by_year', count(*), coalesce(sum(total_co2), 0)
          FROM ({AGG_GLOBAL_EMISSIONS_BY_YEAR})
UNION ALL SELECT 'agg_top_emitters_by_year', count(*), coalesce(sum(total_co2), 0) FROM ({AGG_TOP_EMITTERS_BY_YEAR})
UNION ALL SELECT 'agg_emissions_per_capita', count(*), coalesce(sum(co2_per_capita), 0)
          FROM ({AGG_EMISSIONS_PER_CAPITA})
"""

GOLD_BACKFILL = f"""
WITH {ALL_STARS}, years AS (SELECT snapshot_date, year, count(*) AS fact_rows FROM fact GROUP BY ALL)
SELECT snapshot_date, year, fact_rows, count(country_sk) AS country_count, count(*) FILTER (rank <= 10) AS top_rows,
       count(*) FILTER (population > 0) AS per_capita_rows, min(country_sk) FILTER (rank = 1) AS leader_sk
FROM years LEFT JOIN ranked USING (snapshot_date, year) GROUP BY ALL
"""

STAR_YEAR_RANGE_SCAN = f"""
WITH {ALL_STARS}
SELECT snapshot_date, country_sk, iso_code AS country_id, country, count(DISTINCT year) AS year_count,
       coalesce(sum(co2), 0) AS total_co2
FROM fact JOIN members USING (snapshot_date, country_sk) WHERE year BETWEEN 2000 AND 2020 GROUP BY ALL
"""

STAR_ON_ORDERS = f"""
WITH totals AS (
    SELECT year(o_orderdate) AS year, o_custkey, coalesce(sum({known("o_totalprice")}), 0) AS total_price
    FROM orders WHERE o_orderdate IS NOT NULL AND o_custkey IS NOT NULL GROUP BY ALL
)
SELECT year, dense_rank() OVER (ORDER BY o_custkey) AS customer_sk, o_custkey AS customer_id, c_name AS customer_name,
       total_price, dense_rank() OVER (PARTITION BY year ORDER BY total_price DESC) AS rank
FROM totals LEFT JOIN customer ON c_custkey = o_custkey QUALIFY rank <= 10
"""
