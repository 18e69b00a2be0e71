"""DuckDB SQL equivalents of the streaming jobs' output tables after all input has been processed."""

from emberlake.queries.inputs_sql import (
    CORRECTIONS,
    GATE_FAILURES,
    LATEST,
    LATEST_STAR,
    PARSED,
    PARSED_RECORDS,
    SILVER,
)

STREAM_FILES_TO_SILVER = f"""
WITH {PARSED_RECORDS},
verdicts AS (
    SELECT f.dataset, f.snapshot_date, f.file_name, file_id, count(*) FILTER (kept) AS kept_rows,
           CASE WHEN NOT list_has_all(f.names, ['country', 'year']) OR list_unique(f.names) < len(f.names)
                THEN 'bad_header'
                WHEN bool_or(too_long) THEN 'long_record' {GATE_FAILURES} ELSE 'published'
           END AS verdict
    FROM files f LEFT JOIN parsed USING (file_id) GROUP BY f.dataset, f.snapshot_date, f.file_name, file_id, f.names
)
SELECT dataset, snapshot_date, file_name, file_id,
       CASE WHEN verdict IN ('text_co2', 'negative_co2') THEN 'bad_co2' ELSE verdict END AS outcome,
       CASE WHEN verdict = 'published' THEN kept_rows ELSE 0 END AS rows_written
FROM verdicts
"""

STREAM_QUALITY_MONITOR = f"""
WITH {PARSED}
SELECT snapshot_date, count(*) AS rows_seen, count(*) FILTER (kept) AS rows_kept,
       count(*) FILTER (year <> floor(year)) AS fractional_years,
       count(*) FILTER (kept AND year NOT BETWEEN 1750 AND 2025) AS years_out_of_range,
       count(*) FILTER (kept AND co2_text IS NOT NULL AND (co2 IS NULL OR co2 < 0)) AS bad_co2,
       rows_kept > 0 AND fractional_years + years_out_of_range + bad_co2 = 0 AS would_pass
FROM parsed GROUP BY snapshot_date
"""

STREAM_YEARLY_TOTALS = f"""
WITH {SILVER}
SELECT snapshot_date, year, count(*) AS row_count, coalesce(sum(co2), 0) AS total_co2, avg(co2) AS avg_co2,
       count(DISTINCT iso_code) AS code_count
FROM silver GROUP BY ALL
"""

STREAM_CORRECTIONS_UPSERT = f"""
WITH {CORRECTIONS}
SELECT iso_code, year, correction_id, country, population, co2 FROM winners WHERE change_kind = 'upsert'
"""

STREAM_TOP_EMITTERS = f"""
WITH {LATEST}, {CORRECTIONS},
totals AS (
    SELECT year, iso_code, coalesce(sum(co2), 0) AS total_co2
    FROM latest ANTI JOIN winners USING (iso_code, year) WHERE iso_code IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT year, iso_code, coalesce(co2, 0) FROM winners WHERE change_kind = 'upsert'
)
SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total_co2 DESC) AS rank FROM totals QUALIFY rank <= 10
"""

STREAM_CORRECTION_WINDOWS = f"""
WITH {CORRECTIONS}
SELECT CAST(issued_at AS DATE) AS issue_day, count(*) FILTER (on_time) AS on_time_count,
       count(*) FILTER (NOT on_time) AS late_count,
       count(*) FILTER (on_time AND change_kind = 'upsert') AS upsert_count,
       count(*) FILTER (on_time AND change_kind = 'delete') AS delete_count,
       count(DISTINCT iso_code) FILTER (on_time) AS code_count
FROM (SELECT *, received_at <= issued_at + INTERVAL 72 HOUR AS on_time FROM corrections) GROUP BY ALL
"""

STREAM_FACT_LOOKUP = f"""
WITH {LATEST_STAR}, {CORRECTIONS}
SELECT correction_id, country_sk, change_kind, year, population, co2 FROM corrections LEFT JOIN members USING (iso_code)
"""
