"""DuckDB fragments shared by the other SQL modules. Most constants are lists of common table expressions (CTEs)."""

from __future__ import annotations

from emberlake.functions.cells import MISSING_TOKENS

MEASURES = (
    "population",
    "gdp",
    "energy_use",
    "co2",
    "coal_co2",
    "oil_co2",
    "gas_co2",
    "cement_co2",
    "land_use_co2",
    "methane",
)


def text(cell: str) -> str:
    """Build SQL that returns a cell's text, or null for a missing-value token."""
    return f"CASE WHEN {cell} NOT IN {MISSING_TOKENS!r} THEN {cell} END"


def number(cell: str) -> str:
    """Build SQL that parses a cell as a double, returning null for non-numeric text."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({cell}, '{pattern}') THEN CAST(trim({cell}) AS DOUBLE) END"


def known(value: str) -> str:
    """Build SQL that converts NaN to null and leaves other doubles unchanged."""
    return f"CASE WHEN NOT isnan({value}) THEN {value} END"


def star(source: str, measures: str) -> str:
    """Build the ``members`` (dimension) and ``fact`` CTEs, a star schema for each snapshot of a flat table."""
    return f"""
members AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY iso_code, country, continent NULLS LAST)
              AS country_sk
    FROM (SELECT DISTINCT snapshot_date, iso_code, country, continent FROM {source} WHERE iso_code IS NOT NULL)
),
fact AS (
    SELECT snapshot_date, country_sk, year, {measures} FROM {source} LEFT JOIN members USING (snapshot_date, iso_code)
)"""


SILVER = f"""
silver AS (
    SELECT snapshot_date, country, year, iso_code, continent,
           {", ".join(f"{known(name)} AS {name}" for name in MEASURES)}
    FROM emissions_panel
)"""

LATEST = f"""{SILVER},
latest AS (SELECT * FROM silver WHERE snapshot_date = (SELECT max(snapshot_date) FROM silver))"""

RANKED = """
ranked AS (
    SELECT snapshot_date, year, country_sk, coalesce(sum(co2), 0) AS total_co2, avg(population) AS population,
           dense_rank() OVER (PARTITION BY snapshot_date, year ORDER BY coalesce(sum(co2), 0) DESC) AS rank
    FROM fact WHERE country_sk IS NOT NULL GROUP BY snapshot_date, year, country_sk
)"""

LATEST_STAR = f"{LATEST}, {star('latest', ', '.join(MEASURES))}, {RANKED}"
ALL_STARS = f"{SILVER}, {star('silver', ', '.join(MEASURES))}, {RANKED}"

LATEST_TOTALS = f"""{LATEST},
totals AS (
    SELECT iso_code, year, sum(co2) AS total_co2
    FROM latest WHERE iso_code IS NOT NULL AND co2 IS NOT NULL GROUP BY ALL
)"""

CALENDAR = """
calendar AS (
    SELECT snapshot_date, lag(snapshot_date) OVER by_date AS previous_date,
           lead(snapshot_date) OVER by_date AS next_date, row_number() OVER by_date AS step
    FROM (SELECT DISTINCT snapshot_date FROM emissions_panel) WINDOW by_date AS (ORDER BY snapshot_date)
)"""

PARSED = f"""
parsed AS (
    SELECT *, country IS NOT NULL AND year IS NOT NULL AS kept
    FROM (
        SELECT record_id, snapshot_date, {text("country")} AS country, {number("year")} AS year,
               {text("iso_code")} AS iso_code, {text("continent")} AS continent,
               {number("population")} AS population, {number("gdp")} AS gdp, {number("co2")} AS co2,
               {number("coal_co2")} AS coal_co2, {text("note")} AS note,
               {text("raw_emissions.year")} AS year_text, {text("raw_emissions.co2")} AS co2_text
        FROM raw_emissions
    )
)"""

# Aggregate CASE branches that return the name of the first failed check for a group of parsed records.
GATE_FAILURES = """
    WHEN bool_or(year <> floor(year)) THEN 'fractional_year'
    WHEN count(*) FILTER (kept) = 0 THEN 'empty'
    WHEN bool_or(kept AND year NOT BETWEEN 1750 AND 2025) THEN 'year_range'
    WHEN bool_or(kept AND co2_text IS NOT NULL AND co2 IS NULL) THEN 'text_co2'
    WHEN bool_or(kept AND co2 < 0) THEN 'negative_co2'"""

GATE_RESULTS = f"""{PARSED},
verdicts AS (
    SELECT snapshot_date, CASE {GATE_FAILURES} ELSE 'published' END AS outcome, count(*) AS rows_read
    FROM parsed GROUP BY snapshot_date
),
published AS (SELECT parsed.* FROM parsed JOIN verdicts USING (snapshot_date) WHERE kept AND outcome = 'published')"""

CORRECTIONS = f"""
corrections AS (
    SELECT DISTINCT * REPLACE ({known("population")} AS population, {known("co2")} AS co2)
    FROM emission_corrections
),
valid AS (
    SELECT * FROM corrections
    WHERE iso_code IS NOT NULL AND year BETWEEN 1750 AND 2025
      AND (change_kind = 'delete' OR change_kind = 'upsert' AND country IS NOT NULL AND coalesce(co2, 0) >= 0)
),
winners AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY iso_code, year ORDER BY issued_at DESC, correction_id DESC) = 1
)"""

CURRENT_FILES = """
current_files AS (
    SELECT *, CAST(fetched_at AS DATE) AS snapshot_date FROM source_files
    WHERE http_status < 400 AND body IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY dataset, CAST(fetched_at AS DATE), file_name ORDER BY fetched_at DESC, file_id DESC
    ) = 1
)"""

CSV_RECORDS = rf"""{CURRENT_FILES},
tables AS (
    SELECT dataset, snapshot_date, file_name, file_id,
           [
               [
                   CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END
                   FOR cell IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
               ]
               FOR line IN regexp_extract_all(regexp_replace(body, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+')
           ] AS lines
    FROM current_files
),
files AS (
    SELECT *, lines[1] AS header,
           [replace(lower(regexp_replace(name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_') FOR name IN lines[1]]
           AS names
    FROM tables
),
exports AS (SELECT DISTINCT dataset, snapshot_date, header, names FROM files),
records AS (
    SELECT * EXCLUDE (lines), unnest(lines[2:]) AS cells, unnest(range(1, len(lines))) AS record_number FROM files
)"""


def cell(name: str) -> str:
    """Build SQL that looks up a raw cell in ``records`` by column name."""
    return f"cells[list_position(names, '{name}')]"


PARSED_RECORDS = f"""{CSV_RECORDS},
parsed AS (
    SELECT *, country IS NOT NULL AND year IS NOT NULL AS kept
    FROM (
        SELECT dataset, snapshot_date, file_name, file_id, record_number, names, len(cells) > len(header) AS too_long,
               {text(cell("country"))} AS country, {number(cell("year"))} AS year,
               {text(cell("iso_code"))} AS iso_code, {text(cell("continent"))} AS continent,
               {number(cell("population"))} AS population, {number(cell("gdp"))} AS gdp, {number(cell("co2"))} AS co2,
               {number(cell("coal_co2"))} AS coal_co2, {text(cell("note"))} AS note,
               {text(cell("year"))} AS year_text, {text(cell("co2"))} AS co2_text
        FROM records
    )
)"""
