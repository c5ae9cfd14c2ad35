"""Reference SQL for the reports, written for DuckDB over the input tables
registered as views under their own names.

The statements restate each report's definition directly, without the
Spark operators, and serve as an independent check of them: the tests run
both and compare the rows.
"""

from __future__ import annotations

# Configured limits: variable, decimal limit, criterion name.
LIMITS_CTE = """
lim(variable, threshold, criterion) AS (VALUES
  ('10ws', 10.0::DOUBLE, '10ws_exceed10'), ('10ws', 18.0::DOUBLE, '10ws_exceed18'),
  ('10ws', 21.0::DOUBLE, '10ws_exceed21'), ('100ws', 25.0::DOUBLE, '100ws_exceed25'),
  ('avg_sithick', 0.05::DOUBLE, 'avg_sithick_exceed0.05'), ('avg_sithick', 0.4::DOUBLE, 'avg_sithick_exceed0.4'),
  ('avg_sithick', 0.6::DOUBLE, 'avg_sithick_exceed0.6'), ('avg_siconc', 0.15::DOUBLE, 'avg_siconc_exceed0.15'))
"""

LOADED_CTE = LIMITS_CTE + """,
d AS (SELECT *, year(time) AS y, month(time) AS m FROM exceed_delivery WHERE year(time) BETWEEN 1990 AND 1999),
ff AS (SELECT variable, y, m, min(source_file) AS source_file FROM d GROUP BY ALL),
loaded AS (
  SELECT lim.criterion, d.variable, lim.threshold, d.cell_id, d.lat, d.lon, CAST(d.time AS DATE) AS date,
         CASE WHEN d.exceed_count::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(d.exceed_count AS BIGINT) END AS exceed_count
  FROM d JOIN ff USING (variable, y, m, source_file)
  JOIN lim ON d.variable = lim.variable AND d.threshold = CAST(lim.threshold AS FLOAT))
"""

RULES_CTE = """
r0 AS (SELECT combination, variable, CAST(trim("limit") AS DOUBLE) AS threshold,
              rtrim(rtrim(CAST(CAST(trim("limit") AS DECIMAL(38,12)) AS VARCHAR), '0'), '.') AS lim_text,
              coalesce(allowed_hours, 0) AS allowed FROM limit_rules),
rules AS (SELECT combination, variable, threshold, min(variable || '_exceed' || lim_text) AS criterion,
                 CAST(min(allowed) AS INTEGER) AS allowed_hours FROM r0 GROUP BY ALL),
nrules AS (SELECT *, CAST(count(*) OVER (PARTITION BY combination) AS INTEGER) AS n_criteria FROM rules)
"""

DAYS_CTE = LOADED_CTE + "," + RULES_CTE + """,
alldays AS (
  SELECT r.combination, l.cell_id, any_value(l.lat) AS lat, any_value(l.lon) AS lon, l.date,
         any_value(r.n_criteria) AS n_criteria, count(*) AS n_present,
         max(CASE WHEN l.exceed_count IS NULL THEN 1 ELSE 0 END) AS has_null,
         bool_and(coalesce(l.exceed_count <= r.allowed_hours, false)) AS suitable
  FROM loaded l JOIN nrules r ON l.variable = r.variable AND l.threshold = r.threshold
  GROUP BY r.combination, l.cell_id, l.date),
cdays AS (SELECT combination, cell_id, lat, lon, date, n_criteria, suitable FROM alldays WHERE n_present = n_criteria)
"""

MONTHLY_CTE = DAYS_CTE + """,
monthly AS (SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month,
                   avg(CAST(suitable AS INTEGER)) AS fraction FROM cdays GROUP BY ALL),
yearly AS (SELECT combination, cell_id, lat, lon, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
                  avg(CAST(suitable AS INTEGER)) AS fraction FROM cdays GROUP BY ALL)
"""

FLAGS_CTE = MONTHLY_CTE + """,
wf AS (SELECT combination, cell_id, lat, lon, date,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w3 = 3 THEN 1 ELSE 0 END AS f3,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w5 = 5 THEN 1 ELSE 0 END AS f5,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w7 = 7 THEN 1 ELSE 0 END AS f7
       FROM cdays
       WINDOW w3 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING),
              w5 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING),
              w7 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
ww AS (SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month,
              avg(f3) AS w3, avg(f5) AS w5, avg(f7) AS w7 FROM wf GROUP BY ALL),
windows AS (SELECT combination, cell_id, lat, lon, month, 3 AS window_days, w3 AS fraction FROM ww
            UNION ALL SELECT combination, cell_id, lat, lon, month, 5, w5 FROM ww
            UNION ALL SELECT combination, cell_id, lat, lon, month, 7, w7 FROM ww),
eq AS (SELECT combination, cell_id, lat, lon, month,
              quantile_cont(fraction, 0.05) AS q05, quantile_cont(fraction, 0.5) AS q50,
              quantile_cont(fraction, 0.95) AS q95 FROM yearly GROUP BY ALL),
extremes AS (SELECT combination, cell_id, lat, lon, month, 0.05::DOUBLE AS quantile, q05 AS fraction FROM eq
             UNION ALL SELECT combination, cell_id, lat, lon, month, 0.5::DOUBLE, q50 FROM eq
             UNION ALL SELECT combination, cell_id, lat, lon, month, 0.95::DOUBLE, q95 FROM eq),
products AS (
  SELECT 'windows' AS statistic, combination, cell_id, lat, lon, month, window_days, NULL::DOUBLE AS quantile, fraction FROM windows
  UNION ALL SELECT 'mean', combination, cell_id, lat, lon, month, NULL::INTEGER, NULL::DOUBLE, fraction FROM monthly
  UNION ALL SELECT 'extremes', combination, cell_id, lat, lon, month, NULL::INTEGER, quantile, fraction FROM extremes)
"""

WIND_COUNTS_SQL = "WITH " + LIMITS_CTE + """,
w AS (SELECT variable, cell_id, lat, lon, ts, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE value END AS value FROM wind_samples)
SELECT w.variable, lim.threshold, w.cell_id, w.lat, w.lon, CAST(w.ts AS DATE) AS date,
       count(DISTINCT w.ts) FILTER (WHERE w.value > CAST(lim.threshold AS FLOAT)) AS exceed_count
FROM w JOIN lim ON w.variable = lim.variable
GROUP BY ALL
"""

STREAMING_DAILY_EXCEEDANCE_SQL = "WITH " + LIMITS_CTE + """,
g AS (SELECT received_at, max(ts) AS gmax FROM wind_samples GROUP BY 1),
p AS (SELECT received_at, max(gmax) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM g),
acc AS (SELECT s.* FROM wind_samples s JOIN p USING (received_at) WHERE p.prior IS NULL OR s.ts >= p.prior - INTERVAL 62 DAY),
w AS (SELECT variable, cell_id, lat, lon, ts, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE value END AS value FROM acc)
SELECT w.variable, lim.threshold, w.cell_id, w.lat, w.lon, CAST(w.ts AS DATE) AS date,
       count(DISTINCT w.ts) FILTER (WHERE w.value > CAST(lim.threshold AS FLOAT)) AS exceed_count
FROM w JOIN lim ON w.variable = lim.variable
GROUP BY ALL
"""

ICE_FLAGS_SQL = "WITH " + LIMITS_CTE + """,
i AS (SELECT cell_id, lat, lon, ts, 'avg_sithick' AS variable, avg_sithick AS value FROM ice_daily
      UNION ALL SELECT cell_id, lat, lon, ts, 'avg_siconc', avg_siconc FROM ice_daily)
SELECT i.variable, lim.threshold, i.cell_id, i.lat, i.lon, CAST(i.ts AS DATE) AS date,
       CAST(max(CASE WHEN i.value > CAST(lim.threshold AS FLOAT) AND NOT i.value::VARCHAR IN ('nan', '-nan') THEN 1 ELSE 0 END) AS BIGINT) AS exceed_count
FROM i JOIN lim ON i.variable = lim.variable
GROUP BY ALL
"""

SCAN_OBSERVATIONS_SQL = """
SELECT variable, cell_id, lat, lon, ts, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE CAST(value AS DOUBLE) END AS value FROM wind_samples
UNION ALL SELECT 'avg_sithick', cell_id, lat, lon, ts, CASE WHEN avg_sithick::VARCHAR IN ('nan', '-nan') THEN NULL ELSE CAST(avg_sithick AS DOUBLE) END FROM ice_daily
UNION ALL SELECT 'avg_siconc', cell_id, lat, lon, ts, CASE WHEN avg_siconc::VARCHAR IN ('nan', '-nan') THEN NULL ELSE CAST(avg_siconc AS DOUBLE) END FROM ice_daily
"""

RULE_NORMALIZATION_SQL = "WITH " + RULES_CTE + """
SELECT combination, variable, threshold, criterion, allowed_hours, n_criteria FROM nrules
"""

FIRST_FILE_PER_MONTH_SQL = """
WITH f AS (SELECT variable, CAST(year(time) AS INTEGER) AS year, CAST(month(time) AS INTEGER) AS month, source_file,
                  count(*) AS n_rows FROM exceed_delivery GROUP BY ALL)
SELECT variable, year, month, source_file,
       source_file = min(source_file) OVER (PARTITION BY variable, year, month) AS chosen, n_rows FROM f
"""

DELIVERY_LOAD_SQL = "WITH " + LOADED_CTE + "SELECT * FROM loaded"

MISSING_MONTHS_SQL = """
WITH v(variable) AS (VALUES ('10ws'), ('100ws'), ('avg_sithick'), ('avg_siconc')),
ym AS (SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month FROM range(1990, 2000) t(y), range(1, 13) s(m)),
present AS (SELECT DISTINCT variable, year(time) AS year, month(time) AS month FROM exceed_delivery)
SELECT v.variable, ym.year, ym.month FROM v CROSS JOIN ym
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.variable = v.variable AND p.year = ym.year AND p.month = ym.month)
"""

SELECT_THRESHOLD_SQL = """
SELECT '10ws_exceed18' AS criterion, cell_id, lat, lon, CAST(time AS DATE) AS date,
       CASE WHEN exceed_count::VARCHAR IN ('nan', '-nan') THEN NULL ELSE TRY_CAST(exceed_count AS BIGINT) END AS exceed_count, source_file
FROM exceed_delivery WHERE variable = '10ws' AND threshold = CAST(18 AS FLOAT)
"""

SELECT_PERIOD_SQL = """
SELECT * FROM exceed_delivery WHERE year(time) BETWEEN 1991 AND 1993 AND month(time) = 2
"""

SELECT_BBOX_SQL = """
SELECT DISTINCT cell_id, lat, lon FROM exceed_delivery WHERE lat BETWEEN 60.0 AND 60.5 AND lon BETWEEN 17.4 AND 18.3
"""

SUITABLE_DAYS_SQL = "WITH " + LOADED_CTE + """
SELECT criterion, cell_id, lat, lon, date,
       coalesce(exceed_count <= CASE WHEN variable IN ('10ws', '100ws') THEN 3 ELSE 0 END, false) AS suitable
FROM loaded
"""

SUITABLE_DAYS_LITERAL_SQL = "WITH " + LOADED_CTE + """
SELECT criterion, cell_id, lat, lon, date,
       coalesce(exceed_count <= CASE WHEN variable IN ('10ws', '100ws') THEN 3 ELSE 0 END AND exceed_count <> 1, false) AS suitable
FROM loaded
"""

COMBINE_CRITERIA_SQL = "WITH " + DAYS_CTE + "SELECT * FROM cdays"

COMBINATION_COVERAGE_SQL = "WITH " + DAYS_CTE + """
SELECT combination, cell_id, any_value(n_criteria) AS n_criteria,
       count(*) FILTER (WHERE n_present = n_criteria) AS n_complete,
       count(*) FILTER (WHERE n_present < n_criteria) AS n_partial,
       count(*) FILTER (WHERE n_present = n_criteria AND has_null = 1) AS n_null,
       count(*) FILTER (WHERE n_present = n_criteria AND suitable) AS n_suitable
FROM alldays GROUP BY ALL
"""

MONTHLY_CLIMATOLOGY_SQL = "WITH " + MONTHLY_CTE + "SELECT * FROM monthly"
YEAR_MONTH_MEANS_SQL = "WITH " + MONTHLY_CTE + "SELECT * FROM yearly"
EXTREME_CLIMATOLOGY_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM extremes"
WEATHER_WINDOWS_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM windows"
CLIMATOLOGY_PRODUCTS_SQL = "WITH " + FLAGS_CTE + "SELECT * FROM products"

WINDOW_FLAGS_SQL = "WITH " + FLAGS_CTE + """
SELECT combination, cell_id, date, 3 AS window_days, f3 AS flag FROM wf
UNION ALL SELECT combination, cell_id, date, 5, f5 FROM wf
UNION ALL SELECT combination, cell_id, date, 7, f7 FROM wf
"""

WEATHER_WINDOWS_GAP_BREAK_SQL = "WITH " + DAYS_CTE + """,
g AS (SELECT *, date - DATE '1970-01-01' AS dn FROM cdays),
wf AS (SELECT combination, cell_id, lat, lon, date,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w3 = 3 THEN 1 ELSE 0 END AS f3,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w5 = 5 THEN 1 ELSE 0 END AS f5,
         CASE WHEN sum(CAST(suitable AS INTEGER)) OVER w7 = 7 THEN 1 ELSE 0 END AS f7
       FROM g
       WINDOW w3 AS (PARTITION BY combination, cell_id ORDER BY dn RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING),
              w5 AS (PARTITION BY combination, cell_id ORDER BY dn RANGE BETWEEN 2 PRECEDING AND 2 FOLLOWING),
              w7 AS (PARTITION BY combination, cell_id ORDER BY dn RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
ww AS (SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month,
              avg(f3) AS w3, avg(f5) AS w5, avg(f7) AS w7 FROM wf GROUP BY ALL)
SELECT combination, cell_id, lat, lon, month, 3 AS window_days, w3 AS fraction FROM ww
UNION ALL SELECT combination, cell_id, lat, lon, month, 5, w5 FROM ww
UNION ALL SELECT combination, cell_id, lat, lon, month, 7, w7 FROM ww
"""

WORKABLE_RUN_LENGTHS_SQL = "WITH " + DAYS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY combination, cell_id ORDER BY date) AS pos FROM cdays),
s AS (SELECT *, pos - row_number() OVER (PARTITION BY combination, cell_id ORDER BY date) AS island FROM r WHERE suitable),
runs AS (SELECT combination, cell_id, any_value(lat) AS lat, any_value(lon) AS lon, min(date) AS start, count(*) AS run_days
         FROM s GROUP BY combination, cell_id, island)
SELECT combination, cell_id, lat, lon, CAST(month(start) AS INTEGER) AS month, CAST(run_days AS INTEGER) AS run_days,
       count(*) AS n_runs
FROM runs GROUP BY ALL
"""

WAITING_ON_WEATHER_SQL = "WITH " + DAYS_CTE + """,
st AS (SELECT combination, cell_id, lat, lon, date,
              CASE WHEN sum(CAST(suitable AS INTEGER)) OVER s3 = 3 THEN date END AS st3,
              CASE WHEN sum(CAST(suitable AS INTEGER)) OVER s5 = 5 THEN date END AS st5,
              CASE WHEN sum(CAST(suitable AS INTEGER)) OVER s7 = 7 THEN date END AS st7
       FROM cdays
       WINDOW s3 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING),
              s5 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING),
              s7 AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)),
wt AS (SELECT combination, cell_id, lat, lon, date,
              min(st3) OVER f - date AS w3, min(st5) OVER f - date AS w5, min(st7) OVER f - date AS w7
       FROM st WINDOW f AS (PARTITION BY combination, cell_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)),
lw AS (SELECT combination, cell_id, lat, lon, date, 3 AS window_days, w3 AS wait FROM wt
       UNION ALL SELECT combination, cell_id, lat, lon, date, 5, w5 FROM wt
       UNION ALL SELECT combination, cell_id, lat, lon, date, 7, w7 FROM wt)
SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month, window_days, count(*) AS n_days,
       count(*) FILTER (WHERE wait IS NULL) AS n_censored, avg(wait) AS mean_wait_days,
       CAST(max(wait) AS INTEGER) AS max_wait_days
FROM lw GROUP BY ALL
"""

CENTERED_ROLLING_MEAN_SQL = "WITH " + LOADED_CTE + """,
s AS (SELECT cell_id, lat, lon, date, exceed_count FROM loaded WHERE criterion = '10ws_exceed18')
SELECT cell_id, lat, lon, date, exceed_count,
       CASE WHEN count(exceed_count) OVER w = 3 THEN avg(exceed_count) OVER w END AS rolling_mean
FROM s WINDOW w AS (PARTITION BY cell_id ORDER BY date ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING)
"""

CRITERION_MONTHLY_CLIMATOLOGY_SQL = "WITH " + LOADED_CTE + """
SELECT criterion, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE exceed_count = 0) AS n_suitable,
       (count(*) FILTER (WHERE exceed_count = 0)) / count(*) AS fraction
FROM loaded GROUP BY ALL
"""

ANNUAL_EXCEEDANCE_TOTALS_SQL = "WITH " + LOADED_CTE + """
SELECT criterion, cell_id, CAST(year(date) AS INTEGER) AS year, CAST(coalesce(sum(exceed_count), 0) AS BIGINT) AS total,
       count(*) AS n_days, count(*) FILTER (WHERE exceed_count IS NULL) AS n_null, max(exceed_count) AS max_daily
FROM loaded GROUP BY ALL
"""

PERIOD_COMPARISON_SQL = "WITH " + DAYS_CTE + """,
p AS (SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month,
             avg(CAST(suitable AS INTEGER)) FILTER (WHERE year(date) BETWEEN 1990 AND 1994) AS fraction_a,
             avg(CAST(suitable AS INTEGER)) FILTER (WHERE year(date) BETWEEN 1995 AND 1999) AS fraction_b
      FROM cdays WHERE year(date) BETWEEN 1990 AND 1999 GROUP BY ALL)
SELECT *, fraction_b - fraction_a AS change FROM p
"""

BEST_MONTH_SQL = "WITH " + MONTHLY_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY combination, cell_id ORDER BY fraction DESC, month) AS rn,
             CAST(count(*) OVER (PARTITION BY combination, cell_id) AS INTEGER) AS n_months
      FROM monthly WHERE fraction IS NOT NULL)
SELECT combination, cell_id, lat, lon, month, fraction, n_months FROM r WHERE rn = 1
"""

CRITERION_CATALOG_SQL = "WITH " + LOADED_CTE + """
SELECT l.criterion, l.variable, l.threshold, coalesce(any_value(a.label), l.criterion) AS label,
       any_value(a.reanalysis_criterion) AS reanalysis_criterion, count(*) AS n_rows, count(DISTINCT l.cell_id) AS n_cells,
       count(*) FILTER (WHERE l.exceed_count IS NULL) AS n_missing, min(l.date) AS first_date, max(l.date) AS last_date
FROM loaded l LEFT JOIN source_aliases a ON a.criterion = l.criterion GROUP BY l.criterion, l.variable, l.threshold
"""

ICE_SEASON_LENGTH_SQL = "WITH " + LOADED_CTE + """,
iday AS (SELECT criterion, cell_id, any_value(lat) AS lat, any_value(lon) AS lon, date,
                CAST(CASE WHEN month(date) >= 7 THEN year(date) ELSE year(date) - 1 END AS INTEGER) AS season,
                max(exceed_count) AS c
         FROM loaded WHERE variable IN ('avg_sithick', 'avg_siconc') GROUP BY criterion, cell_id, date),
isl AS (SELECT criterion, cell_id, season,
               (date - DATE '1970-01-01') - row_number() OVER (PARTITION BY criterion, cell_id, season ORDER BY date) AS island
        FROM iday WHERE c >= 1),
longest AS (SELECT criterion, cell_id, season, max(len) AS longest_run
            FROM (SELECT criterion, cell_id, season, count(*) AS len FROM isl GROUP BY criterion, cell_id, season, island)
            GROUP BY ALL)
SELECT d.criterion, d.cell_id, any_value(d.lat) AS lat, any_value(d.lon) AS lon, d.season, count(*) AS n_days,
       count(*) FILTER (WHERE d.c IS NULL) AS n_missing, count(*) FILTER (WHERE d.c >= 1) AS n_ice_days,
       min(d.date) FILTER (WHERE d.c >= 1) AS first_ice_date, max(d.date) FILTER (WHERE d.c >= 1) AS last_ice_date,
       CAST(coalesce(any_value(l.longest_run), 0) AS BIGINT) AS longest_run
FROM iday d LEFT JOIN longest l ON d.criterion = l.criterion AND d.cell_id = l.cell_id AND d.season = l.season
GROUP BY d.criterion, d.cell_id, d.season
"""

EXCEEDANCE_EPISODES_SQL = "WITH " + LOADED_CTE + """,
o AS (SELECT criterion, cell_id, lat, lon, date,
             (date - DATE '1970-01-01') - row_number() OVER (PARTITION BY criterion, cell_id ORDER BY date) AS run
      FROM loaded WHERE exceed_count >= 1),
e AS (SELECT criterion, cell_id, any_value(lat) AS lat, any_value(lon) AS lon, min(date) AS start, count(*) AS days
      FROM o GROUP BY criterion, cell_id, run)
SELECT criterion, cell_id, lat, lon, CAST(month(start) AS INTEGER) AS month, count(*) AS n_episodes,
       sum(days) AS n_days, avg(days) AS mean_days, max(days) AS max_days
FROM e GROUP BY ALL
"""

SEASON_WINDOW_CALENDAR_SQL = "WITH " + FLAGS_CTE + """,
starts AS (SELECT *, lead(f5, 2, 0) OVER (PARTITION BY combination, cell_id ORDER BY date) AS starts FROM wf),
cal AS (SELECT combination, cell_id, lat, lon, strftime(date, '%m-%d') AS calendar_day, avg(starts) AS p FROM starts GROUP BY ALL)
SELECT combination, cell_id, lat, lon, 5 AS window_days, 0.5::DOUBLE AS level, count(*) AS n_calendar_days,
       count(*) FILTER (WHERE p >= 0.5) AS n_likely_days,
       min(calendar_day) FILTER (WHERE p >= 0.5) AS first_day, max(calendar_day) FILTER (WHERE p >= 0.5) AS last_day
FROM cal GROUP BY combination, cell_id, lat, lon
"""

SELECT_SLICE_SQL = "WITH " + FLAGS_CTE + """
SELECT combination, cell_id, lat, lon, fraction FROM windows WHERE window_days = 5 AND month = 7
"""

WRITE_PRODUCTS_SQL = "WITH " + FLAGS_CTE + """
SELECT combination, statistic, '1990_1999' AS period,
       CASE statistic WHEN 'windows' THEN 1 WHEN 'mean' THEN 2 ELSE 3 END AS position,
       combination || CASE statistic WHEN 'windows' THEN '_weather_windows' WHEN 'mean' THEN '_climatology'
                       ELSE '_extreme_climatology' END || '_years_1990_1999' AS product_name,
       count(*) AS n_rows
FROM products GROUP BY ALL
"""

READ_PRODUCTS_SQL = "WITH " + FLAGS_CTE + "SELECT *, '1990_1999' AS period FROM products"

AREA_BOX = """
JOIN areas a ON {t}.lat BETWEEN least(a.lat_a, a.lat_b) AND greatest(a.lat_a, a.lat_b)
            AND {t}.lon BETWEEN least(a.lon_a, a.lon_b) AND greatest(a.lon_a, a.lon_b)
"""

ASSIGN_AREAS_SQL = """
WITH c AS (SELECT DISTINCT cell_id, lat, lon FROM exceed_delivery)
SELECT a.area, a.role, c.cell_id, c.lat, c.lon FROM c""" + AREA_BOX.format(t="c")

ZONAL_CTE = MONTHLY_CTE + """,
z AS (SELECT a.area, m.combination, m.month, m.lat, avg(m.fraction) AS fraction FROM monthly m""" + AREA_BOX.format(t="m") + """
      GROUP BY ALL)
"""

ZONAL_MEAN_SQL = "WITH " + ZONAL_CTE + "SELECT area, combination, month, lat, fraction FROM z"

AREA_WEIGHTED_MEAN_SQL = "WITH " + ZONAL_CTE + """
SELECT area, combination, month, sum(coalesce(fraction, 0) * cos(radians(lat))) / sum(cos(radians(lat))) AS fraction
FROM z GROUP BY ALL
"""

AREA_WEIGHTED_MEAN_RENORMALIZED_SQL = "WITH " + ZONAL_CTE + """
SELECT area, combination, month,
       sum(fraction * cos(radians(lat))) / sum(CASE WHEN fraction IS NOT NULL THEN cos(radians(lat)) END) AS fraction
FROM z GROUP BY ALL
"""

AREA_WINDOW_LIKELIHOOD_SQL = "WITH " + FLAGS_CTE + """,
z AS (SELECT a.area, w.combination, w.month, w.window_days, w.lat, avg(w.fraction) AS fraction FROM windows w""" + AREA_BOX.format(t="w") + """
      WHERE a.role IN ('profile', 'both') GROUP BY ALL)
SELECT area, combination, month, window_days,
       sum(coalesce(fraction, 0) * cos(radians(lat))) / sum(cos(radians(lat))) AS likelihood
FROM z GROUP BY ALL
"""

AREA_PROFILE_SQL = "WITH " + FLAGS_CTE + """,
s AS (SELECT combination, cell_id, lat, lon, month, 'mean' AS k, fraction FROM monthly
      UNION ALL SELECT combination, cell_id, lat, lon, month, CAST(quantile AS VARCHAR), fraction FROM extremes),
z AS (SELECT a.area, s.combination, s.month, s.k, s.lat, avg(s.fraction) AS fraction FROM s""" + AREA_BOX.format(t="s") + """
      WHERE a.role IN ('profile', 'both') GROUP BY ALL),
m AS (SELECT area, combination, month, k,
             sum(coalesce(fraction, 0) * cos(radians(lat))) / sum(cos(radians(lat))) AS fraction FROM z GROUP BY ALL)
SELECT m.area, any_value(a.title) AS title, m.combination, m.month,
       max(fraction) FILTER (WHERE k = 'mean') AS mean, max(fraction) FILTER (WHERE k = '0.05') AS q05,
       max(fraction) FILTER (WHERE k = '0.5') AS q50, max(fraction) FILTER (WHERE k = '0.95') AS q95
FROM m JOIN areas a ON a.area = m.area GROUP BY m.area, m.combination, m.month
"""

AREA_CATALOG_SQL = """
WITH b AS (SELECT area, trim(title) AS title, role, least(lat_a, lat_b) AS lat_min, greatest(lat_a, lat_b) AS lat_max,
                  least(lon_a, lon_b) AS lon_min, greatest(lon_a, lon_b) AS lon_max FROM areas)
SELECT b.*,
  (SELECT count(DISTINCT cell_id) FROM exceed_delivery e WHERE e.lat BETWEEN b.lat_min AND b.lat_max AND e.lon BETWEEN b.lon_min AND b.lon_max) AS n_model_cells,
  (SELECT count(DISTINCT cell_id) FROM reanalysis_stats r WHERE r.lat BETWEEN b.lat_min AND b.lat_max AND r.lon BETWEEN b.lon_min AND b.lon_max) AS n_reanalysis_cells
FROM b
"""

READ_REANALYSIS_CTE = """
rea AS (SELECT a.criterion, a.label, r.cell_id, r.lat, r.lon, r.month, r.quantile,
               CASE WHEN CAST(r.fraction AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE r.fraction END AS fraction
        FROM reanalysis_stats r JOIN source_aliases a ON r.criterion = a.reanalysis_criterion)
"""

READ_REANALYSIS_SQL = "WITH " + READ_REANALYSIS_CTE + "SELECT * FROM rea"

MODEL_STATS_CTE = LOADED_CTE + """,
cd AS (SELECT l.criterion, l.cell_id, l.lat, l.lon, l.date, coalesce(l.exceed_count = 0, false) AS suitable FROM loaded l
       WHERE l.criterion IN (SELECT criterion FROM source_aliases WHERE reanalysis_criterion IS NOT NULL)),
cy AS (SELECT criterion, cell_id, lat, lon, year(date) AS year, CAST(month(date) AS INTEGER) AS month,
              avg(CAST(suitable AS INTEGER)) AS f FROM cd GROUP BY ALL),
model AS (
  SELECT criterion, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month, NULL::DOUBLE AS quantile,
         avg(CAST(suitable AS INTEGER)) AS fraction FROM cd GROUP BY ALL
  UNION ALL SELECT criterion, cell_id, lat, lon, month, 0.05::DOUBLE, quantile_cont(f, 0.05) FROM cy GROUP BY ALL
  UNION ALL SELECT criterion, cell_id, lat, lon, month, 0.5::DOUBLE, quantile_cont(f, 0.5) FROM cy GROUP BY ALL
  UNION ALL SELECT criterion, cell_id, lat, lon, month, 0.95::DOUBLE, quantile_cont(f, 0.95) FROM cy GROUP BY ALL),
""" + READ_REANALYSIS_CTE

STACK_SOURCES_SQL = "WITH " + MODEL_STATS_CTE + """
SELECT 'model' AS source, * FROM model
UNION ALL SELECT 'reanalysis', criterion, cell_id, lat, lon, month, quantile, fraction FROM rea
"""

COMPARE_SOURCES_SQL = "WITH " + MODEL_STATS_CTE + """,
va AS (SELECT * FROM areas WHERE role IN ('verification', 'both')),
zm AS (SELECT a.area, s.criterion, s.month, coalesce(s.quantile, -1) AS qk, s.lat, avg(s.fraction) AS f FROM model s
       JOIN va a ON s.lat BETWEEN least(a.lat_a, a.lat_b) AND greatest(a.lat_a, a.lat_b)
                AND s.lon BETWEEN least(a.lon_a, a.lon_b) AND greatest(a.lon_a, a.lon_b) GROUP BY ALL),
zr AS (SELECT a.area, s.criterion, s.month, coalesce(s.quantile, -1) AS qk, s.lat, avg(s.fraction) AS f FROM rea s
       JOIN va a ON s.lat BETWEEN least(a.lat_a, a.lat_b) AND greatest(a.lat_a, a.lat_b)
                AND s.lon BETWEEN least(a.lon_a, a.lon_b) AND greatest(a.lon_a, a.lon_b) GROUP BY ALL),
am AS (SELECT area, criterion, month, qk, sum(coalesce(f, 0) * cos(radians(lat))) / sum(cos(radians(lat))) AS model FROM zm GROUP BY ALL),
ar AS (SELECT area, criterion, month, qk, sum(coalesce(f, 0) * cos(radians(lat))) / sum(cos(radians(lat))) AS reanalysis FROM zr GROUP BY ALL),
j AS (SELECT coalesce(am.area, ar.area) AS area, coalesce(am.criterion, ar.criterion) AS criterion,
             coalesce(am.month, ar.month) AS month, coalesce(am.qk, ar.qk) AS qk, am.model, ar.reanalysis
      FROM am FULL JOIN ar ON am.area = ar.area AND am.criterion = ar.criterion AND am.month = ar.month AND am.qk = ar.qk)
SELECT j.area, j.criterion, sa.label, j.month, CASE WHEN j.qk >= 0 THEN j.qk END AS quantile, j.model, j.reanalysis,
       j.model - j.reanalysis AS difference
FROM j LEFT JOIN source_aliases sa ON sa.criterion = j.criterion
"""

AXES_CTE = """
lat_v AS (SELECT DISTINCT lat AS v FROM exceed_delivery),
lat_g AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS idx, v - lag(v) OVER (ORDER BY v) AS gap FROM lat_v),
lat_ax AS (SELECT v AS lat, idx AS lat_idx, (SELECT min(v) FROM lat_v) AS lat_v0, (SELECT median(gap) FROM lat_g) AS lat_step FROM lat_g),
lon_v AS (SELECT DISTINCT lon AS v FROM exceed_delivery),
lon_g AS (SELECT v, row_number() OVER (ORDER BY v) - 1 AS idx, v - lag(v) OVER (ORDER BY v) AS gap FROM lon_v),
lon_ax AS (SELECT v AS lon, idx AS lon_idx, (SELECT min(v) FROM lon_v) AS lon_v0, (SELECT median(gap) FROM lon_g) AS lon_step FROM lon_g)
"""

GRID_SPACING_SQL = "WITH " + AXES_CTE + """
SELECT 'lat' AS axis, count(*) AS n_values, median(gap) AS step FROM lat_g
UNION ALL SELECT 'lon', count(*), median(gap) FROM lon_g
"""

CELL_BOUNDS_SQL = "WITH " + AXES_CTE + """,
c AS (SELECT DISTINCT cell_id, lat, lon FROM exceed_delivery)
SELECT c.cell_id, c.lat, c.lon, lat_v0 + (lat_idx - 0.5) * lat_step AS lat_lo, lat_v0 + (lat_idx + 0.5) * lat_step AS lat_hi,
       lon_v0 + (lon_idx - 0.5) * lon_step AS lon_lo, lon_v0 + (lon_idx + 0.5) * lon_step AS lon_hi
FROM c JOIN lat_ax USING (lat) JOIN lon_ax USING (lon)
"""

CLASSIFY_LEVELS_SQL = "WITH " + MONTHLY_CTE + """,
lv AS (SELECT *, CASE WHEN contains(combination, 'Installation')
                      THEN [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]
                      ELSE [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[] END AS levels FROM monthly)
SELECT combination, cell_id, month, fraction, CAST(len(levels) AS INTEGER) AS n_levels,
       CASE WHEN fraction IS NOT NULL THEN CAST(len(list_filter(levels, lambda x: x <= fraction)) AS INTEGER) END AS class
FROM lv
"""

MAP_LAYERS_SQL = "WITH " + FLAGS_CTE + "," + AXES_CTE + """,
lv AS (SELECT m.*, CASE WHEN contains(m.combination, 'Installation')
                      THEN [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]
                      ELSE [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[] END AS levels,
              ww.w3, ww.w5, ww.w7
       FROM monthly m LEFT JOIN ww USING (combination, cell_id, month))
SELECT combination, cell_id, month,
       lat_v0 + (lat_idx - 0.5) * lat_step AS lat_lo, lat_v0 + (lat_idx + 0.5) * lat_step AS lat_hi,
       lon_v0 + (lon_idx - 0.5) * lon_step AS lon_lo, lon_v0 + (lon_idx + 0.5) * lon_step AS lon_hi,
       fraction, CASE WHEN fraction IS NOT NULL THEN CAST(len(list_filter(levels, lambda x: x <= fraction)) AS INTEGER) END AS class,
       w3 AS ww3, w5 AS ww5, w7 AS ww7
FROM lv JOIN lat_ax USING (lat) JOIN lon_ax USING (lon)
"""

MISSING_VALUE_REPORT_SQL = "WITH o AS (" + SCAN_OBSERVATIONS_SQL + """)
SELECT variable, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_missing, count(DISTINCT (cell_id, ts)) AS n_keys,
       count(*) - count(DISTINCT (cell_id, ts)) AS n_repeated, count(DISTINCT cell_id) AS n_cells,
       (count(*) FILTER (WHERE value IS NULL)) / count(*) AS missing_share
FROM o GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
SELECT variable, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE received_at > ts + INTERVAL 62 DAY) AS n_late,
       max(date_diff('second', ts, received_at)) AS max_lateness_s, count(DISTINCT source_file) AS n_files
FROM wind_samples GROUP BY ALL
"""

SAMPLE_QUARANTINE_SQL = """
WITH k AS (SELECT variable, cell_id, ts, count(*) AS n,
                  count(*) FILTER (WHERE value IS NULL OR value::VARCHAR IN ('nan', '-nan')) AS n_missing,
                  count(DISTINCT value) FILTER (WHERE NOT value::VARCHAR IN ('nan', '-nan')) AS n_values
           FROM wind_samples GROUP BY ALL),
r AS (SELECT variable, cell_id, ts, 'missing' AS reason, n_missing AS n_rows FROM k
      UNION ALL SELECT variable, cell_id, ts, 'repeat', n - n_missing - 1 FROM k
      UNION ALL SELECT variable, cell_id, ts, 'conflict', CASE WHEN n_values > 1 THEN n_values ELSE 0 END FROM k)
SELECT * FROM r WHERE n_rows > 0
"""

LATEST_DELIVERY_SAMPLES_SQL = """
WITH s AS (SELECT *, date_trunc('month', ts) AS ym FROM wind_samples),
f AS (SELECT variable, cell_id, ym, source_file, min(received_at) AS arrival FROM s GROUP BY ALL),
pick AS (SELECT variable, cell_id, ym, arg_max(source_file, (arrival, source_file)) AS source_file FROM f GROUP BY ALL)
SELECT s.variable, s.cell_id, any_value(s.lat) AS lat, any_value(s.lon) AS lon, s.ts,
       max(CASE WHEN s.value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE s.value END) AS value, s.source_file
FROM s JOIN pick USING (variable, cell_id, ym, source_file) GROUP BY s.variable, s.cell_id, s.ts, s.source_file
"""

EXCEEDANCE_STORE_SQL = "(" + WIND_COUNTS_SQL + ") UNION ALL (" + ICE_FLAGS_SQL + ")"

GRIDDED_FILE_MANIFEST_SQL = "WITH " + LOADED_CTE + """
SELECT variable, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(count(DISTINCT threshold) AS INTEGER) AS n_thresholds, CAST(count(DISTINCT lat) AS INTEGER) AS n_lat,
       CAST(count(DISTINCT lon) AS INTEGER) AS n_lon, CAST(count(DISTINCT date) AS INTEGER) AS n_days,
       count(exceed_count) AS n_values,
       strftime(min(date_trunc('month', date)), '%Y_%m_%d') || '_to_' || strftime(last_day(min(date)), '%Y_%m_%d') || '_' ||
       variable || '_timestep_' || CASE WHEN variable IN ('10ws', '100ws') THEN '60' ELSE '1440' END || '_daily_thresh_exceed' AS file_name
FROM loaded GROUP BY variable, year(date), month(date)
"""


STREAMING_MONTHLY_SQL = "WITH " + DAYS_CTE + """
SELECT combination, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE suitable) AS n_suitable, (count(*) FILTER (WHERE suitable)) / count(*) AS fraction
FROM cdays GROUP BY ALL
"""


RAW_LOADED_CTE = """
rl AS (SELECT DISTINCT variable, CAST(trim("limit") AS DOUBLE) AS threshold FROM limit_rules),
obs AS (SELECT variable, cell_id, lat, lon, ts, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE value END AS value
        FROM wind_samples WHERE year(ts) BETWEEN 1990 AND 1999
        UNION ALL SELECT 'avg_sithick', cell_id, lat, lon, ts,
               CASE WHEN avg_sithick::VARCHAR IN ('nan', '-nan') THEN NULL ELSE avg_sithick END
        FROM ice_daily WHERE year(ts) BETWEEN 1990 AND 1999
        UNION ALL SELECT 'avg_siconc', cell_id, lat, lon, ts,
               CASE WHEN avg_siconc::VARCHAR IN ('nan', '-nan') THEN NULL ELSE avg_siconc END
        FROM ice_daily WHERE year(ts) BETWEEN 1990 AND 1999),
loaded AS (
  SELECT o.variable, rl.threshold, o.cell_id, o.lat, o.lon, CAST(o.ts AS DATE) AS date,
         CASE WHEN o.variable IN ('10ws', '100ws')
              THEN count(DISTINCT o.ts) FILTER (WHERE o.value > CAST(rl.threshold AS FLOAT))
              ELSE max(CASE WHEN o.value > CAST(rl.threshold AS FLOAT) THEN 1 ELSE 0 END) END AS exceed_count
  FROM obs o JOIN rl ON o.variable = rl.variable
  GROUP BY o.variable, rl.threshold, o.cell_id, o.lat, o.lon, CAST(o.ts AS DATE))
"""

RAW_PRODUCTS_SQL = "WITH " + FLAGS_CTE.replace(LOADED_CTE, RAW_LOADED_CTE) + "SELECT * FROM products"

LIMITING_CRITERIA_SQL = "WITH " + DAYS_CTE + """,
c AS (SELECT r.combination, r.criterion, l.cell_id, l.lat, l.lon, l.date, NOT coalesce(l.exceed_count <= r.allowed_hours, false) AS failed
      FROM loaded l JOIN nrules r ON l.variable = r.variable AND l.threshold = r.threshold
      JOIN cdays d ON d.combination = r.combination AND d.cell_id = l.cell_id AND d.date = l.date),
n AS (SELECT *, sum(CAST(failed AS INTEGER)) OVER (PARTITION BY combination, cell_id, date) AS n_failing FROM c)
SELECT combination, criterion, cell_id, lat, lon, CAST(month(date) AS INTEGER) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE failed) AS n_failed, count(*) FILTER (WHERE failed AND n_failing = 1) AS n_sole
FROM n GROUP BY ALL
"""

AREA_OPERATIONS_SQL = "WITH " + FLAGS_CTE.replace(DAYS_CTE, DAYS_CTE.replace("cdays AS", "celldays AS") + """,
inside AS (SELECT a.area, d.* FROM celldays d JOIN areas a ON a.role IN ('profile', 'both')
           AND d.lat BETWEEN least(a.lat_a, a.lat_b) AND greatest(a.lat_a, a.lat_b)
           AND d.lon BETWEEN least(a.lon_a, a.lon_b) AND greatest(a.lon_a, a.lon_b)),
held AS (SELECT area, combination, count(DISTINCT cell_id) AS n FROM inside GROUP BY ALL),
cdays AS (SELECT combination, area AS cell_id, 0 AS lat, 0 AS lon, date, bool_and(suitable) AS suitable
          FROM inside JOIN held USING (area, combination) GROUP BY combination, area, date, n HAVING count(*) = n)
""") + """
SELECT statistic, cell_id AS area, combination, month, window_days, quantile, fraction FROM products
"""

NEW_WIND_CTE = LOADED_CTE.replace("loaded AS", "delivered AS") + """,
loaded AS (SELECT variable, threshold, cell_id, lat, lon, date, exceed_count FROM delivered WHERE variable IN ('avg_sithick', 'avg_siconc')
           UNION ALL SELECT * FROM (""" + WIND_COUNTS_SQL + """) WHERE year(date) BETWEEN 1990 AND 1999)
"""

WIND_RERUN_MAP_SQL = "WITH " + FLAGS_CTE.replace(LOADED_CTE, NEW_WIND_CTE) + """,
lv AS (SELECT m.*, CASE WHEN contains(m.combination, 'Installation')
                      THEN [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]::DOUBLE[]
                      ELSE [0.5, 0.55, 0.6, 0.65, 0.7, 0.75, 0.8, 0.85, 0.9, 0.95]::DOUBLE[] END AS levels,
              ww.w3 AS ww3, ww.w5 AS ww5, ww.w7 AS ww7
       FROM monthly m LEFT JOIN ww USING (combination, cell_id, month))
SELECT combination, cell_id, lat, lon, month, fraction, CAST(len(list_filter(levels, lambda x: x <= fraction)) AS INTEGER) AS class, ww3, ww5, ww7
FROM lv WHERE lon BETWEEN -5 AND 30 AND lat BETWEEN 50 AND 68
"""

NEW_RUN_CTE = LIMITS_CTE + """,
loaded AS (SELECT * FROM (""" + WIND_COUNTS_SQL + ") WHERE year(date) BETWEEN 1990 AND 1999 UNION ALL SELECT * FROM (" + ICE_FLAGS_SQL + """) WHERE year(date) BETWEEN 1990 AND 1999)
"""

MODEL_RUN_COMPARISON_SQL = "WITH o AS (WITH " + FLAGS_CTE + """
  SELECT m.combination, m.cell_id, m.lat, m.lon, m.month, m.fraction AS delivered, eq.q05 AS low, eq.q95 AS high
  FROM monthly m JOIN eq USING (combination, cell_id, month)),
n AS (WITH """ + FLAGS_CTE.replace(LOADED_CTE, NEW_RUN_CTE) + """ SELECT * FROM monthly)
SELECT combination, cell_id, coalesce(o.lat, n.lat) AS lat, coalesce(o.lon, n.lon) AS lon, month, delivered, fraction AS new_run,
       fraction - delivered AS change, low, high, fraction < low - 1e-9 OR fraction > high + 1e-9 AS outside
FROM o FULL JOIN n USING (combination, cell_id, month)
"""

WIND_RESOURCE_SQL = """
WITH w AS (SELECT cell_id, lat, lon, ts, variable, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE CAST(value AS DOUBLE) END AS v FROM wind_samples),
k AS (SELECT cell_id, lat, lon, ts, variable, max(v) AS v FROM w GROUP BY ALL),
p AS (SELECT a.cell_id, a.lat, a.lon, a.ts, a.v AS low, b.v AS high FROM k a JOIN k b ON a.cell_id = b.cell_id AND a.ts = b.ts
      WHERE a.variable = '10ws' AND b.variable = '100ws' AND a.v IS NOT NULL AND b.v IS NOT NULL)
SELECT cell_id, lat, lon, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_pairs, avg(low) AS mean_10, avg(high) AS mean_100,
       CASE WHEN avg(low) > 0 AND avg(high) > 0 THEN log10(avg(high) / avg(low)) END AS shear,
       0.5 * 1.225 * avg(high ** 3) AS power_density, avg(CASE WHEN high > 25 THEN 1.0 ELSE 0.0 END) AS stop_share
FROM p GROUP BY ALL
"""

EXTREME_WIND_SQL = """
WITH w AS (SELECT *, CASE WHEN value::VARCHAR IN ('nan', '-nan') THEN NULL ELSE CAST(value AS DOUBLE) END AS v FROM wind_samples),
y AS (SELECT variable, cell_id, lat, lon, year(ts) AS year, max(v) AS v FROM w WHERE v IS NOT NULL GROUP BY ALL),
m AS (SELECT variable, cell_id, lat, lon, CAST(count(*) AS INTEGER) AS n_years, avg(v) AS m, stddev_samp(v) * sqrt(6) / pi() AS b FROM y GROUP BY ALL)
SELECT variable, cell_id, lat, lon, r AS return_years, n_years,
       CASE WHEN n_years > 1 THEN m - 0.5772156649 * b - b * ln(-ln(1 - 1.0::DOUBLE / r)) END AS level
FROM m, (VALUES (10), (50), (100)) t(r)
"""


def streaming_queries() -> dict[str, str]:
    """Reference SQL of the streaming jobs: their final tables equal these."""
    return {
    }


def all_queries() -> dict[str, str]:
    """Reference SQL per report name."""
    return {
        "scan_observations": SCAN_OBSERVATIONS_SQL,
        "daily_exceedance": WIND_COUNTS_SQL,
        "ice_threshold_flags": ICE_FLAGS_SQL,
        "rule_normalization": RULE_NORMALIZATION_SQL,
        "first_file_per_month": FIRST_FILE_PER_MONTH_SQL,
        "delivery_load_job": DELIVERY_LOAD_SQL,
        "missing_month_report": MISSING_MONTHS_SQL,
        "select_threshold": SELECT_THRESHOLD_SQL,
        "select_period": SELECT_PERIOD_SQL,
        "select_bbox": SELECT_BBOX_SQL,
        "suitable_days": SUITABLE_DAYS_SQL,
        "suitable_days_literal": SUITABLE_DAYS_LITERAL_SQL,
        "combine_criteria": COMBINE_CRITERIA_SQL,
        "combination_coverage": COMBINATION_COVERAGE_SQL,
        "monthly_climatology": MONTHLY_CLIMATOLOGY_SQL,
        "year_month_means": YEAR_MONTH_MEANS_SQL,
        "extreme_climatology": EXTREME_CLIMATOLOGY_SQL,
        "weather_windows": WEATHER_WINDOWS_SQL,
        "weather_windows_gap_break": WEATHER_WINDOWS_GAP_BREAK_SQL,
        "window_flags": WINDOW_FLAGS_SQL,
        "centered_rolling_mean": CENTERED_ROLLING_MEAN_SQL,
        "workable_run_lengths": WORKABLE_RUN_LENGTHS_SQL,
        "waiting_on_weather": WAITING_ON_WEATHER_SQL,
        "criterion_monthly_climatology": CRITERION_MONTHLY_CLIMATOLOGY_SQL,
        "annual_exceedance_totals": ANNUAL_EXCEEDANCE_TOTALS_SQL,
        "period_comparison": PERIOD_COMPARISON_SQL,
        "best_month_per_cell": BEST_MONTH_SQL,
        "criterion_catalog": CRITERION_CATALOG_SQL,
        "ice_season_length": ICE_SEASON_LENGTH_SQL,
        "season_window_calendar": SEASON_WINDOW_CALENDAR_SQL,
        "exceedance_episodes": EXCEEDANCE_EPISODES_SQL,
        "climatology_job": CLIMATOLOGY_PRODUCTS_SQL,
        "raw_to_products_job": RAW_PRODUCTS_SQL,
        "write_products": WRITE_PRODUCTS_SQL,
        "read_products": READ_PRODUCTS_SQL,
        "select_slice": SELECT_SLICE_SQL,
        "exceedance_job": EXCEEDANCE_STORE_SQL,
        "exceedance_upsert_job": WIND_COUNTS_SQL,
        "gridded_file_export": GRIDDED_FILE_MANIFEST_SQL,
        "assign_areas": ASSIGN_AREAS_SQL,
        "zonal_mean": ZONAL_MEAN_SQL,
        "area_weighted_mean": AREA_WEIGHTED_MEAN_SQL,
        "area_weighted_mean_renormalized": AREA_WEIGHTED_MEAN_RENORMALIZED_SQL,
        "area_profile": AREA_PROFILE_SQL,
        "area_window_likelihood": AREA_WINDOW_LIKELIHOOD_SQL,
        "area_catalog": AREA_CATALOG_SQL,
        "read_reanalysis": READ_REANALYSIS_SQL,
        "stack_sources": STACK_SOURCES_SQL,
        "compare_sources": COMPARE_SOURCES_SQL,
        "grid_spacing": GRID_SPACING_SQL,
        "cell_bounds": CELL_BOUNDS_SQL,
        "classify_levels": CLASSIFY_LEVELS_SQL,
        "map_layers": MAP_LAYERS_SQL,
        "sample_quarantine": SAMPLE_QUARANTINE_SQL,
        "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
        "missing_value_report": MISSING_VALUE_REPORT_SQL,
        "latest_delivery_samples": LATEST_DELIVERY_SAMPLES_SQL,
        "limiting_criteria": LIMITING_CRITERIA_SQL,
        "area_operations_job": AREA_OPERATIONS_SQL,
        "wind_rerun_map_job": WIND_RERUN_MAP_SQL,
        "model_run_comparison_job": MODEL_RUN_COMPARISON_SQL,
        "wind_resource_job": WIND_RESOURCE_SQL,
        "extreme_wind_job": EXTREME_WIND_SQL,
    }
