"""DuckDB SQL that computes the expected results of the Silver queries."""

from emberlake.queries.inputs_sql import (
    CORRECTIONS,
    LATEST,
    MEASURES,
    PARSED,
    PARSED_RECORDS,
    SILVER,
    GATE_RESULTS,
    known,
    star,
)

SILVER_BUILD = f"""
WITH {PARSED_RECORDS}
SELECT snapshot_date, country, CAST(year AS BIGINT) AS year, iso_code, continent, population, gdp, co2, coal_co2, note
FROM parsed
WHERE kept AND dataset = 'emissions'
  AND snapshot_date = (SELECT max(snapshot_date) FROM current_files WHERE dataset = 'emissions')
"""

SILVER_BACKFILL = f"""
WITH {GATE_RESULTS}
SELECT snapshot_date, outcome, rows_read, count(record_id) AS rows_written, coalesce(sum(co2), 0) AS total_co2
FROM verdicts LEFT JOIN published USING (snapshot_date) GROUP BY ALL
"""

SILVER_QUARANTINE = f"""
WITH {PARSED},
reasons AS (
    SELECT record_id,
           CASE WHEN year <> floor(year) THEN 'fractional_year' WHEN country IS NULL THEN 'missing_country'
                WHEN year_text IS NULL THEN 'missing_year' WHEN year IS NULL THEN 'text_year'
                WHEN year NOT BETWEEN 1750 AND 2025 THEN 'year_range'
                WHEN co2_text IS NOT NULL AND co2 IS NULL THEN 'text_co2' WHEN co2 < 0 THEN 'negative_co2'
           END AS reason
    FROM parsed
)
SELECT record_id, snapshot_date, reason, country, year, co2
FROM raw_emissions JOIN reasons USING (record_id) WHERE reason IS NOT NULL
"""

QUALITY_REPORT = f"""
WITH {PARSED},
staged AS (SELECT *, unnest(['raw', 'cleaned']) AS stage, unnest([true, kept]) AS included FROM parsed),
counts AS (
    SELECT snapshot_date, stage,
           [CAST(count(*) FILTER (included) = 0 AS BIGINT),
            count(*) FILTER (included AND country IS NULL),
            count(*) FILTER (included AND year IS NULL),
            count(*) FILTER (included AND year NOT BETWEEN 1750 AND 2025),
            count(*) FILTER (included AND co2 < 0)] AS counts
    FROM staged GROUP BY ALL
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT snapshot_date, stage, generate_subscripts(counts, 1) AS position,
           unnest(['not_empty', 'country_not_null', 'year_not_null', 'year_range', 'co2_non_negative']) AS rule,
           unnest(counts) AS violations
    FROM counts
)
"""

_NUMERIC_COLUMNS = ("year", *MEASURES)
_NON_NUMERIC_COLUMNS = ("snapshot_date", "country", "iso_code", "continent")
_CELLS = " UNION ALL ".join(
    [
        f"SELECT snapshot_date, '{name}', {name} IS NULL, CAST({name} AS DOUBLE) FROM silver"
        for name in _NUMERIC_COLUMNS
    ]
    + [
        f"SELECT snapshot_date, '{name}', {name} IS NULL, NULL FROM silver"
        for name in _NON_NUMERIC_COLUMNS
    ]
)

QUALITY_RULES_REPORT = f"""
WITH {SILVER},
cells (snapshot_date, column_name, is_null, value) AS ({_CELLS}),
checks AS (SELECT *, unnest((SELECT list(DISTINCT snapshot_date) FROM silver)) AS snapshot_date FROM quality_rules),
counts AS (
    SELECT snapshot_date, rule_id,
           CASE WHEN rule_kind = 'required' THEN CAST(count(is_null) = 0 AS BIGINT)
                WHEN rule_kind = 'not_null' AND count(is_null) > 0 THEN count(*) FILTER (is_null)
                WHEN rule_kind = 'range' AND column_name IN {_NUMERIC_COLUMNS!r} THEN count(*) FILTER (
                    value < {known("min_value")} OR value > {known("max_value")}
                )
           END AS violations
    FROM checks LEFT JOIN cells USING (snapshot_date, column_name)
    GROUP BY snapshot_date, rule_id, rule_kind, column_name
)
SELECT *, CASE WHEN violations = 0 THEN 'passed' WHEN violations > 0 THEN 'failed' ELSE 'skipped' END AS outcome,
       rule_id IS NOT DISTINCT FROM min(rule_id) FILTER (violations > 0) OVER (PARTITION BY snapshot_date)
       AS first_failure
FROM counts
"""

LAYER_RECONCILIATION = f"""
WITH {PARSED}, cleaned AS (SELECT * FROM parsed WHERE kept), {star("cleaned", "co2")}
SELECT snapshot_date, count(*) AS raw_rows, count(*) FILTER (kept) AS silver_rows,
       count(*) FILTER (kept AND iso_code IS NULL) AS unkeyed_rows,
       (SELECT count(*) FROM fact WHERE fact.snapshot_date = parsed.snapshot_date) AS fact_rows,
       coalesce(sum(co2), 0) AS raw_co2, coalesce(sum(co2) FILTER (kept), 0) AS silver_co2,
       (SELECT coalesce(sum(co2), 0) FROM fact WHERE fact.snapshot_date = parsed.snapshot_date) AS fact_co2
FROM parsed GROUP BY snapshot_date
"""

SNAPSHOT_OVERWRITE = f"""
WITH {SILVER},
dates AS (SELECT DISTINCT snapshot_date AS day FROM silver ORDER BY day DESC LIMIT 2),
stored AS (
    SELECT snapshot_date, year, co2 FROM silver WHERE snapshot_date < (SELECT max(day) FROM dates)
    UNION ALL
    SELECT (SELECT max(day) FROM dates), year, co2 FROM silver WHERE snapshot_date = (SELECT min(day) FROM dates)
)
SELECT snapshot_date, year, count(*) AS row_count, coalesce(sum(co2), 0) AS total_co2 FROM stored GROUP BY ALL
"""

CORRECTIONS_MERGE = f"""
WITH {LATEST}, {CORRECTIONS}
SELECT country, year, iso_code, population, co2, CAST(NULL AS BIGINT) AS correction_id
FROM latest ANTI JOIN winners USING (iso_code, year)
UNION ALL
SELECT country, year, iso_code, population, co2, correction_id FROM winners WHERE change_kind = 'upsert'
"""

YEARLY_TOTALS_REFRESH = f"""
WITH {LATEST}, {CORRECTIONS},
months AS (SELECT list(DISTINCT CAST(date_trunc('month', received_at) AS DATE)) FROM corrections),
monthly_winners AS (
    SELECT * FROM (SELECT *, unnest((FROM months)) AS batch_month FROM valid)
    WHERE received_at < batch_month + INTERVAL 1 MONTH
    QUALIFY row_number() OVER (PARTITION BY batch_month, iso_code, year ORDER BY issued_at DESC, correction_id DESC) = 1
),
states AS (
    SELECT batch_month, year, iso_code, co2
    FROM (SELECT *, unnest((FROM months)) AS batch_month FROM latest)
    ANTI JOIN monthly_winners USING (batch_month, iso_code, year)
    UNION ALL
    SELECT batch_month, year, iso_code, co2 FROM monthly_winners WHERE change_kind = 'upsert'
)
SELECT batch_month, year, coalesce(sum(co2), 0) AS total_co2, count(DISTINCT iso_code) AS code_count
FROM states GROUP BY ALL
"""
