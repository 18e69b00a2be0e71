"""DuckDB SQL equivalents of the individual pipeline steps."""

from emberlake.queries.inputs_sql import (
    ALL_STARS,
    LATEST,
    LATEST_TOTALS,
    PARSED,
    PARSED_RECORDS,
    GATE_RESULTS,
    number,
)


def _build_check_sql(**violation_exprs: str) -> str:
    rule_queries = (
        f"""SELECT snapshot_date, CAST({position} AS BIGINT) AS position, '{rule}' AS rule,
                   CAST({count_expr} AS BIGINT) AS violations, violations = 0 AS passed
            FROM parsed GROUP BY snapshot_date"""
        for position, (rule, count_expr) in enumerate(violation_exprs.items(), start=1)
    )
    return f"WITH {PARSED} {' UNION ALL '.join(rule_queries)}"


CSV_SCAN = f"""
WITH {PARSED_RECORDS}
SELECT country, year, iso_code, population, co2 FROM parsed
WHERE dataset = 'emissions'
  AND snapshot_date = (SELECT max(snapshot_date) FROM current_files WHERE dataset = 'emissions')
"""

TABLE_SHAPE = """
SELECT snapshot_date, count(*) AS row_count, (SELECT count(*) - 2 FROM (DESCRIBE raw_emissions)) AS column_count
FROM raw_emissions GROUP BY snapshot_date
"""

COERCE_INTEGER = f"""
SELECT record_id, year_text, CASE WHEN value = floor(value) THEN TRY_CAST(value AS BIGINT) END AS year
FROM (SELECT record_id, year AS year_text, {number("year")} AS value FROM raw_emissions)
"""

DROP_INCOMPLETE = f"WITH {PARSED} SELECT record_id, snapshot_date, country, year FROM parsed WHERE kept"

CHECK_NOT_EMPTY = _build_check_sql(not_empty="count(*) FILTER (kept) = 0")

CHECK_NOT_NULL = _build_check_sql(
    country_not_null="count(*) - count(country)", year_not_null="count(*) - count(year)"
)

CHECK_RANGE = _build_check_sql(
    year_range="count(*) FILTER (kept AND year NOT BETWEEN 1750 AND 2025)"
)

CHECK_NON_NEGATIVE = _build_check_sql(
    co2_non_negative="count(*) FILTER (kept AND co2 < 0)"
)

QUALITY_GATE = f"WITH {GATE_RESULTS} SELECT * FROM verdicts"

SILVER_TABLE = f"""
WITH {GATE_RESULTS}
SELECT record_id, snapshot_date, country, CAST(year AS BIGINT) AS year, iso_code, continent,
       population, gdp, co2, coal_co2, note
FROM published
"""

PARQUET_SCAN = PARQUET_SINK = PARTITIONED_SINK = f"WITH {LATEST} SELECT * FROM latest"

SURROGATE_KEY = f"""
WITH {ALL_STARS} SELECT snapshot_date, iso_code AS country_id, country, continent, country_sk FROM members
"""

SURROGATE_LOOKUP = f"""
WITH {ALL_STARS}
SELECT snapshot_date, silver.country, year, country_sk FROM silver LEFT JOIN members USING (snapshot_date, iso_code)
"""

DENSE_RANK = f"""
WITH {LATEST_TOTALS} SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total_co2 DESC) AS rank FROM totals
"""

TOP_N_PER_GROUP = f"""
WITH {LATEST_TOTALS}
SELECT *, dense_rank() OVER (PARTITION BY iso_code ORDER BY total_co2 DESC) AS rank FROM totals QUALIFY rank <= 3
"""

ROUND_SCALED = f"WITH {LATEST_TOTALS} SELECT *, round_even(total_co2 * 1e2, 0) / 1e2 AS published_co2 FROM totals"
