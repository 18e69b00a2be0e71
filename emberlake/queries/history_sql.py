"""DuckDB SQL that computes the expected results of the cross-snapshot queries."""

from emberlake.queries.inputs_sql import ALL_STARS, CALENDAR, SILVER


def _differs(left: str, right: str) -> str:
    return f"(({left} IS NULL) <> ({right} IS NULL) OR coalesce(abs({left} - {right}) > 0.0005, false))"


def _comparison_ctes(table: str) -> str:
    """Build the ``earlier`` and ``later`` CTEs, which align consecutive snapshots of a table on the later date."""
    return f"""
earlier AS (
    SELECT {table}.* REPLACE (next_date AS snapshot_date), true AS present
    FROM {table} JOIN calendar USING (snapshot_date) WHERE next_date IS NOT NULL
),
later AS (
    SELECT {table}.*, true AS present FROM {table} JOIN calendar USING (snapshot_date) WHERE previous_date IS NOT NULL
)"""


_MEASURES_CTE = """
figures AS (
    SELECT snapshot_date, iso_code, year, sum(co2) AS co2, avg(population) AS population
    FROM silver WHERE iso_code IS NOT NULL GROUP BY ALL
)"""

_ATTRIBUTES_CTE = """
attributes AS (
    SELECT snapshot_date, iso_code AS country_id, country, continent FROM emissions_panel WHERE iso_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_date, iso_code ORDER BY year DESC, country, continent NULLS LAST
    ) = 1
)"""

SNAPSHOT_DIFF = f"""
WITH {SILVER}, {CALENDAR}, {_MEASURES_CTE}, {_comparison_ctes("figures")}
SELECT snapshot_date, iso_code, year,
       CASE WHEN o.present IS NULL THEN 'added' WHEN n.present IS NULL THEN 'removed'
            WHEN {_differs("o.co2", "n.co2")} OR {_differs("o.population", "n.population")} THEN 'revised'
       END AS change,
       o.co2 AS old_co2, n.co2 AS new_co2, o.population AS old_population, n.population AS new_population
FROM earlier o FULL JOIN later n USING (snapshot_date, iso_code, year) WHERE change IS NOT NULL
"""

SURROGATE_KEY_DRIFT = f"""
WITH {ALL_STARS}, {CALENDAR}, {_comparison_ctes("members")}
SELECT coalesce(o.snapshot_date, n.snapshot_date) AS snapshot_date, coalesce(o.iso_code, n.iso_code) AS country_id,
       coalesce(o.country, n.country) AS country, coalesce(o.continent, n.continent) AS continent,
       o.country_sk AS old_sk, n.country_sk AS new_sk,
       CASE WHEN old_sk IS NULL THEN 'added' WHEN new_sk IS NULL THEN 'removed'
            WHEN old_sk <> new_sk THEN 'shifted' ELSE 'same' END AS change
FROM earlier o FULL JOIN later n
  ON o.snapshot_date = n.snapshot_date AND o.iso_code = n.iso_code AND o.country = n.country
 AND o.continent IS NOT DISTINCT FROM n.continent
"""

DIM_COUNTRY_STABLE_KEYS = f"""
WITH {_ATTRIBUTES_CTE},
spans AS (
    SELECT country_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM attributes GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY first_seen, country_id) AS country_sk, country_id, country, continent,
       first_seen, last_seen, last_seen = (SELECT max(snapshot_date) FROM emissions_panel) AS is_active
FROM spans JOIN attributes USING (country_id) WHERE snapshot_date = last_seen
"""

DIM_COUNTRY_HISTORY = f"""
WITH {CALENDAR}, {_ATTRIBUTES_CTE},
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY country_id, country, continent ORDER BY step) AS run
    FROM attributes JOIN calendar USING (snapshot_date)
)
SELECT country_id, row_number() OVER (PARTITION BY country_id ORDER BY min(step)) AS version, country, continent,
       min(snapshot_date) AS valid_from, last(next_date ORDER BY step) AS valid_to
FROM runs GROUP BY country_id, country, continent, run
"""

EMISSIONS_VALUE_HISTORY = f"""
WITH {SILVER}, {CALENDAR}, {_MEASURES_CTE}, {_comparison_ctes("figures")},
turning_points AS (
    SELECT iso_code, year, snapshot_date, n.present, n.co2
    FROM earlier o FULL JOIN (SELECT *, true AS present FROM figures) n USING (snapshot_date, iso_code, year)
    WHERE o.present IS NULL OR n.present IS NULL OR {_differs("o.co2", "n.co2")}
)
SELECT iso_code, year, snapshot_date AS valid_from,
       lead(snapshot_date) OVER (PARTITION BY iso_code, year ORDER BY snapshot_date) AS valid_to, co2 AS total_co2
FROM turning_points QUALIFY present
"""

COUNTRY_IDENTITY_RESOLUTION = """
WITH RECURSIVE uses AS (SELECT DISTINCT iso_code, country FROM emissions_panel WHERE iso_code IS NOT NULL),
connected AS (
    SELECT DISTINCT iso_code, iso_code AS other FROM uses
    UNION
    SELECT c.iso_code, b.iso_code FROM connected c JOIN uses a ON a.iso_code = c.other JOIN uses b USING (country)
),
identities AS (SELECT iso_code, min(other) AS identity_code FROM connected GROUP BY ALL),
sizes AS (
    SELECT identity_code, count(DISTINCT iso_code) AS code_count, count(DISTINCT country) AS name_count
    FROM identities JOIN uses USING (iso_code) GROUP BY ALL
)
SELECT iso_code, identity_code, code_count, name_count FROM identities JOIN sizes USING (identity_code)
"""
