"""DuckDB SQL that computes the expected results of the reports."""

from emberlake.queries.inputs_sql import LATEST, LATEST_STAR, LATEST_TOTALS, SILVER

EMISSIONS_GROWTH = f"""
WITH {LATEST_TOTALS}
SELECT t.*, t.total_co2 - p.total_co2 AS change_co2, change_co2 / nullif(p.total_co2, 0) AS growth_rate,
       avg(t.total_co2) OVER recent AS moving_avg_co2, count(*) OVER recent AS window_years
FROM totals t LEFT JOIN totals p ON p.iso_code = t.iso_code AND p.year = t.year - 1
WINDOW recent AS (PARTITION BY t.iso_code ORDER BY t.year RANGE 4 PRECEDING)
"""

CUMULATIVE_EMISSIONS = f"""
WITH {LATEST_TOTALS}
SELECT *, sum(total_co2) OVER (PARTITION BY iso_code ORDER BY year) AS cumulative_co2,
       cumulative_co2 / nullif(sum(total_co2) OVER (ORDER BY year), 0) AS historic_share
FROM totals
"""

PEAK_EMISSIONS = f"""
WITH {LATEST_TOTALS}
SELECT iso_code, first(year ORDER BY total_co2 DESC, year) AS peak_year, max(total_co2) AS peak_co2,
       max(year) AS last_year, last(total_co2 ORDER BY year) AS last_co2,
       (peak_co2 - last_co2) / nullif(peak_co2, 0) AS decline
FROM totals GROUP BY iso_code
"""

SERIES_GAP_FILL = f"""
WITH {LATEST_TOTALS},
years AS (SELECT iso_code, unnest(generate_series(min(year), max(year))) AS year FROM totals GROUP BY iso_code)
SELECT y.iso_code, y.year,
       CASE WHEN a.year = b.year THEN a.total_co2
            ELSE a.total_co2 + (b.total_co2 - a.total_co2) * (y.year - a.year) / (b.year - a.year) END AS total_co2,
       greatest(b.year - a.year - 1, 0) AS gap_years
FROM years y
ASOF JOIN totals a ON a.iso_code = y.iso_code AND y.year >= a.year
ASOF JOIN totals b ON b.iso_code = y.iso_code AND y.year <= b.year
"""

EMISSIONS_TREND = f"""
WITH {LATEST_TOTALS}
SELECT iso_code, count(*) AS year_count,
       CASE WHEN abs(regr_slope(total_co2, year)) < 1e-9 THEN 0 ELSE regr_slope(total_co2, year) END AS slope,
       avg(year) AS mean_year, avg(total_co2) AS mean_co2,
       CASE WHEN slope = 0 THEN 0 ELSE corr(total_co2, year) ** 2 END AS r_squared
FROM totals GROUP BY iso_code HAVING count(*) >= 3
"""

CARBON_INTENSITY = f"""
WITH {LATEST},
figures AS (
    SELECT iso_code, year, sum(co2) AS emitted, avg(gdp) AS output FROM latest WHERE iso_code IS NOT NULL
    GROUP BY ALL HAVING emitted IS NOT NULL AND output > 0
)
SELECT f.iso_code, f.year, f.emitted / f.output AS co2_per_gdp,
       f.output > p.output AND f.emitted < p.emitted AS decoupled
FROM figures f LEFT JOIN figures p ON p.iso_code = f.iso_code AND p.year = f.year - 10
"""

EMISSIONS_DECOMPOSITION = f"""
WITH {LATEST},
figures AS (
    SELECT iso_code, year, avg(population) AS p, avg(gdp) AS g, sum(energy_use) AS e, sum(co2) AS c
    FROM latest WHERE iso_code IS NOT NULL GROUP BY ALL HAVING p > 0 AND g > 0 AND e > 0 AND c > 0
),
factors AS (
    SELECT now.iso_code, now.year, now.c - old.c AS change_co2,
           now.p / old.p AS p, now.g / old.g AS g, now.e / old.e AS e, now.c / old.c AS c,
           CASE WHEN now.c = old.c THEN old.c ELSE old.c * (now.c / old.c - 1) / ln(now.c / old.c) END AS weight
    FROM figures now JOIN figures old ON old.iso_code = now.iso_code AND old.year = now.year - 1
)
SELECT iso_code, year, change_co2, weight * ln(p) AS population_effect, weight * ln(g / p) AS affluence_effect,
       weight * ln(e / g) AS energy_intensity_effect, weight * ln(c / e) AS carbon_intensity_effect
FROM factors
"""

TOP_EMITTERS_REPORT = f"""
WITH {LATEST_STAR}
SELECT r.year, r.country_sk, iso_code AS country_id, country, r.total_co2, r.rank,
       r.total_co2 / nullif(sum(r.total_co2) OVER (PARTITION BY r.year), 0) AS share, p.rank AS previous_rank
FROM ranked r JOIN members m ON m.country_sk = r.country_sk
LEFT JOIN ranked p ON p.country_sk = r.country_sk AND p.year = r.year - 1
QUALIFY r.rank <= 10
"""

TOP_PER_CAPITA_EMITTERS = f"""
WITH {LATEST_STAR},
rated AS (
    SELECT year, country_sk, country, population, total_co2 / population AS co2_per_capita,
           dense_rank() OVER (PARTITION BY year ORDER BY total_co2 / population DESC) AS rank, ranked.rank AS total_rank
    FROM ranked JOIN members USING (country_sk) WHERE population > 0
)
SELECT * FROM rated WHERE rank <= 10
"""

TOP_TEN_SPELLS = f"""
WITH {LATEST_TOTALS},
leaders AS (
    SELECT *, dense_rank() OVER (PARTITION BY year ORDER BY total_co2 DESC) AS rank FROM totals QUALIFY rank <= 10
),
entries AS (
    SELECT *, CASE WHEN lag(year) OVER (PARTITION BY iso_code ORDER BY year) IS DISTINCT FROM year - 1 THEN year END
              AS entered
    FROM leaders
),
spells AS (SELECT *, max(entered) OVER (PARTITION BY iso_code ORDER BY year) AS first_year FROM entries)
SELECT iso_code, first_year, max(year) AS last_year, min(rank) AS best_rank, sum(total_co2) AS spell_co2
FROM spells GROUP BY ALL
"""

CONTINENT_DECADE_ROLLUP = f"""
WITH {SILVER}
SELECT snapshot_date,
       CASE grouping(continent, decade) WHEN 0 THEN 'continent_decade' WHEN 1 THEN 'continent' WHEN 2 THEN 'decade'
            ELSE 'all' END AS level,
       continent, decade, coalesce(sum(co2), 0) AS total_co2, avg(co2) AS avg_co2,
       count(DISTINCT iso_code) AS code_count
FROM (SELECT *, year // 10 * 10 AS decade FROM silver WHERE iso_code IS NOT NULL)
GROUP BY snapshot_date, CUBE (continent, decade)
"""

FUEL_MIX_BY_CONTINENT = f"""
WITH {SILVER},
fuels AS (
    SELECT snapshot_date, continent, year, coalesce(sum(coal_co2), 0) AS coal, coalesce(sum(oil_co2), 0) AS oil,
           coalesce(sum(gas_co2), 0) AS gas, coalesce(sum(cement_co2), 0) AS cement
    FROM silver WHERE iso_code IS NOT NULL GROUP BY ALL
)
SELECT snapshot_date, continent, year, coal + oil + gas + cement AS fuel_co2,
       coal / nullif(fuel_co2, 0) AS coal_share, oil / nullif(fuel_co2, 0) AS oil_share,
       gas / nullif(fuel_co2, 0) AS gas_share, cement / nullif(fuel_co2, 0) AS cement_share
FROM fuels
"""

GROUP_ROLLUP_TOTALS = f"""
WITH RECURSIVE {LATEST},
contained AS (
    SELECT DISTINCT group_name, member_code AS iso_code FROM group_members WHERE member_code IS NOT NULL
    UNION
    SELECT g.group_name, c.iso_code FROM group_members g JOIN contained c ON c.group_name = g.member_group
),
published AS (
    SELECT country AS group_name, year, sum(co2) AS published_co2 FROM latest WHERE iso_code IS NULL GROUP BY ALL
)
SELECT group_name, year, count(DISTINCT iso_code) AS code_count, coalesce(sum(co2), 0) AS total_co2, published_co2
FROM contained JOIN latest USING (iso_code) LEFT JOIN published USING (group_name, year) GROUP BY ALL
"""

# The Gini coefficient is one minus twice the area under the Lorenz curve.
EMISSIONS_INEQUALITY = f"""
WITH {SILVER},
codes AS (
    SELECT snapshot_date, year, iso_code, sum(co2) AS t, avg(population) AS p FROM silver WHERE iso_code IS NOT NULL
    GROUP BY ALL HAVING t IS NOT NULL AND p > 0
),
curve AS (SELECT *, sum(t) OVER (PARTITION BY snapshot_date, year ORDER BY t / p, iso_code) AS t_so_far FROM codes),
years AS (
    SELECT snapshot_date, year, count(*) AS code_count, sum(t) / sum(p) AS co2_per_capita,
           1 - sum(p * (2 * t_so_far - t)) / nullif(sum(p) * sum(t), 0) AS gini
    FROM curve GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN gini < 1e-9 THEN 0 ELSE gini END AS gini) FROM years
"""
