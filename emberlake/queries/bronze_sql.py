"""DuckDB reference SQL for the Bronze queries."""

from emberlake.model import GOLD_TABLES
from emberlake.queries.inputs_sql import (
    CSV_RECORDS,
    CURRENT_FILES,
    PARSED_RECORDS,
    number,
    text,
)

BRONZE_INGEST = f"""
WITH {CURRENT_FILES}
SELECT dataset, snapshot_date, file_name,
       'bronze/' || dataset || '/snapshot_date=' || snapshot_date || '/' || file_name AS object_path,
       octet_length(encode(body)) AS size_bytes, sha256(body) AS sha256
FROM current_files
"""

CSV_SCAN_ALL_SNAPSHOTS = f"""
WITH {PARSED_RECORDS}
SELECT snapshot_date, file_name, country, year_text AS year, iso_code, continent, population, co2
FROM parsed WHERE dataset = 'emissions' AND NOT too_long
"""

_HEADER_CELLS_CTE = """
header_cells AS (
    SELECT dataset, snapshot_date, generate_subscripts(header, 1) AS position,
           unnest(header) AS raw_name, unnest(names) AS column_name
    FROM exports
)"""

CSV_SCHEMA_INFERENCE = f"""
WITH {CSV_RECORDS}, {_HEADER_CELLS_CTE},
cell_values AS (
    SELECT dataset, snapshot_date, position, raw_name, cells IS NOT NULL AS is_record,
           {text("cells[position]")} AS value
    FROM header_cells LEFT JOIN records USING (dataset, snapshot_date)
),
counts AS (
    SELECT dataset, snapshot_date, position, raw_name, count(value) AS filled,
           count(*) FILTER (is_record AND value IS NULL) AS null_count,
           count(TRY_CAST(value AS BIGINT)) FILTER (regexp_full_match(value, ' *[+-]?[0-9]+ *')) AS integers,
           count({number("value")}) AS numbers,
           count(*) FILTER (value IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS booleans
    FROM cell_values GROUP BY ALL
)
SELECT dataset, snapshot_date, position, raw_name,
       CASE WHEN filled = 0 THEN 'double' WHEN null_count = 0 AND integers = filled THEN 'bigint'
            WHEN numbers = filled THEN 'double' WHEN booleans = filled THEN 'boolean' ELSE 'string'
       END AS inferred_type,
       null_count
FROM counts
"""

CSV_TABLE_SHAPE = f"""
WITH {CSV_RECORDS}
SELECT files.dataset, files.snapshot_date, count(DISTINCT file_id) AS file_count,
       max(len(files.header)) AS column_count, count(cells) AS row_count,
       count(*) FILTER (len(cells) < len(files.header)) AS short_rows,
       count(*) FILTER (len(cells) > len(files.header)) AS long_rows
FROM files LEFT JOIN records USING (file_id) GROUP BY ALL
"""

NORMALIZE_COLUMNS = f"""
WITH {CSV_RECORDS}, {_HEADER_CELLS_CTE}
SELECT *, count(*) OVER (PARTITION BY dataset, snapshot_date, column_name) > 1 AS collides FROM header_cells
"""

CHECK_REQUIRED_COLUMNS = f"""
WITH {CSV_RECORDS},
stages AS (
    SELECT *, unnest(['silver', 'star', 'aggregates', 'per_capita']) AS stage, unnest([2, 3, 4, 5]) AS needed
    FROM exports
),
gaps AS (
    SELECT *, [name FOR name IN (['country', 'year', 'iso_code', 'co2', 'population'])[:needed]
               IF NOT list_contains(names, name)] AS missing
    FROM stages
)
SELECT dataset, snapshot_date, stage, coalesce(array_to_string(list_sort(missing), ','), '') AS missing_columns,
       len(missing) = 0 AS passed
FROM gaps
"""

SCHEMA_DRIFT = f"""
WITH {CSV_RECORDS},
steps AS (
    SELECT *, lag(snapshot_date) OVER by_date AS previous_date, lag(names) OVER by_date AS old_names
    FROM exports WINDOW by_date AS (PARTITION BY dataset ORDER BY snapshot_date)
),
places AS (
    SELECT *, list_position(old_names, column_name) AS old_position, list_position(names, column_name) AS new_position
    FROM (SELECT *, unnest(list_distinct(names || old_names)) AS column_name FROM steps WHERE previous_date IS NOT NULL)
)
SELECT dataset, snapshot_date, previous_date, column_name,
       CASE WHEN old_position IS NULL THEN 'added' WHEN new_position IS NULL THEN 'removed' ELSE 'moved' END AS change,
       CAST(old_position AS BIGINT) AS old_position, CAST(new_position AS BIGINT) AS new_position
FROM places WHERE old_position IS DISTINCT FROM new_position
"""

_IS_DATE = "coalesce(strftime(TRY_CAST(label AS DATE), '%Y-%m-%d') = label AND len(label) = 10, false)"

SNAPSHOT_LIST = f"""
WITH segments AS (
    SELECT DISTINCT *, split_part(object_path, '/', 1) AS dataset, unnest(string_split(object_path, '/')[2:]) AS segment
    FROM lake_objects
),
labelled AS (SELECT *, segment[15:] AS label FROM segments WHERE starts_with(segment, 'snapshot_date='))
SELECT lake_id, container, dataset, label AS snapshot_label, count(*) AS object_count,
       CAST(sum(size_bytes) AS BIGINT) AS total_bytes, {_IS_DATE} AS is_date,
       label = max(label) OVER (PARTITION BY lake_id, container, dataset) AS is_latest
FROM labelled GROUP BY lake_id, container, dataset, label
"""

SNAPSHOT_RESOLVE = """
WITH segments AS (
    SELECT *, unnest(string_split(object_path, '/')) AS segment FROM lake_objects WHERE container = 'bronze'
),
labelled AS (SELECT *, segment[15:] AS label FROM segments WHERE starts_with(segment, 'snapshot_date=')),
seen AS (
    SELECT request_id, nullif(requested_date, '') AS wanted, max(label) AS latest,
           bool_or(label = requested_date) AS found
    FROM run_requests r LEFT JOIN labelled o
      ON o.lake_id = r.lake_id AND starts_with(object_path, dataset || '/') AND modified_at <= requested_at
    GROUP BY ALL
)
SELECT request_id, CASE WHEN latest IS NOT NULL THEN coalesce(wanted, latest) END AS snapshot_label,
       CASE WHEN latest IS NULL THEN 'no_snapshots' WHEN wanted IS NULL THEN 'latest'
            WHEN found THEN 'requested' ELSE 'not_found' END AS outcome
FROM seen
"""

LAKE_PENDING_WORK = f"""
WITH objects AS (
    SELECT *, CAST(label AS DATE) AS snapshot_date
    FROM (
        SELECT *, unnest(regexp_extract(object_path, '(?s)^([^/]*)/snapshot_date=([^/]*)/(.*)',
                                        ['name', 'label', 'rest']))
        FROM lake_objects
    )
    WHERE {_IS_DATE}
),
landed AS (
    SELECT lake_id, snapshot_date, max(modified_at) AS landed_at
    FROM objects WHERE container = 'bronze' AND name = 'emissions' AND size_bytes > 0 GROUP BY ALL
),
silver AS (
    SELECT lake_id, snapshot_date, modified_at AS silver_at
    FROM objects WHERE container = 'silver' AND name = 'emissions' AND rest = '_SUCCESS'
),
gold AS (
    SELECT lake_id, snapshot_date, min(modified_at) AS gold_at FROM objects
    WHERE container = 'gold' AND rest = '_SUCCESS' AND name IN (
        'dim_country', 'fact_emissions', 'agg_global_emissions_by_year', 'agg_top_emitters_by_year',
        'agg_emissions_per_capita'
    )
    GROUP BY ALL HAVING count(*) = 5
)
SELECT lake_id, snapshot_date,
       CASE WHEN silver_at IS NULL OR silver_at < landed_at THEN 'silver'
            WHEN gold_at IS NULL OR gold_at < silver_at THEN 'gold' ELSE 'none' END AS next_job,
       CASE WHEN silver_at IS NULL THEN 'unfinished' WHEN silver_at < landed_at THEN 'stale'
            WHEN gold_at IS NULL THEN 'unfinished' WHEN gold_at < silver_at THEN 'stale' END AS reason
FROM landed LEFT JOIN silver USING (lake_id, snapshot_date) LEFT JOIN gold USING (lake_id, snapshot_date)
"""

SNAPSHOT_RETENTION_PLAN = f"""
WITH landed AS ({LAKE_PENDING_WORK}),
sizes AS (
    SELECT lake_id, split_part(object_path, '/', 2) AS folder, CAST(sum(size_bytes) AS BIGINT) AS total_bytes
    FROM lake_objects
    WHERE object_path LIKE '%/%/%' AND split_part(object_path, '/', 1) IN {("emissions", *GOLD_TABLES)!r}
    GROUP BY ALL
)
SELECT own.lake_id, own.snapshot_date, total_bytes,
       CASE WHEN own.next_job <> 'none' THEN 'pending'
            WHEN count(later.snapshot_date) < 3 THEN 'latest'
            WHEN min(later.snapshot_date) > last_day(own.snapshot_date) THEN 'month_end'
            ELSE 'expire' END AS decision
FROM landed own
JOIN sizes ON sizes.lake_id = own.lake_id AND folder = 'snapshot_date=' || own.snapshot_date
LEFT JOIN landed later
  ON later.lake_id = own.lake_id AND later.snapshot_date > own.snapshot_date AND later.next_job = 'none'
GROUP BY own.lake_id, own.snapshot_date, total_bytes, own.next_job
"""
