"""Reference SQL (DuckDB dialect) stating what the cross-feed reports return."""

from envmart.plans.air.reference_sql import AIR_HISTORY_CTE
from envmart.plans.energy.reference_sql import ELECTRICITY_RAW_CTE
from envmart.plans.solar.reference_sql import SOLAR_RAW_CTE
from envmart.plans.water.reference_sql import WATER_HISTORY_CTE


def _mean(c: str, alias: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT({c}), 0) AS {alias}"


def _sum(c: str, alias: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 9))) AS DOUBLE) AS {alias}"


_WATER = WATER_HISTORY_CTE.replace("iso AS (", "water_iso AS (")
_SOLAR = SOLAR_RAW_CTE.replace("iso AS (", "solar_iso AS (").replace("JOIN iso i", "JOIN solar_iso i")
_ELEC = ELECTRICITY_RAW_CTE.replace("iso AS (", "elec_iso AS (").replace("JOIN iso i", "JOIN elec_iso i")

REGIONAL_DAILY_DASHBOARD_SQL = f"""WITH {AIR_HISTORY_CTE}, {_WATER}, {_SOLAR},
a AS (
  SELECT i.iso_code, CAST(h.datetime AS DATE) AS day, {_mean('h.pm10', 'pm10')}, {_mean('h.pm25', 'pm25')}
  FROM air_history h JOIN iso i ON i.metro = h.metro WHERE h.datetime IS NOT NULL GROUP BY 1, 2
),
w AS (
  SELECT i.iso_code, CAST(h.datetime AS DATE) AS day, {_mean('h.pH', 'ph')}, {_mean('h.cl', 'cl')}
  FROM water_history h JOIN iso i ON i.metro = split_part(h.facultyAddr, ' ', 1) WHERE h.datetime IS NOT NULL GROUP BY 1, 2
),
s AS (SELECT isocode AS iso_code, date AS day, {_sum('amgo', 'solar')} FROM solar_mart GROUP BY 1, 2),
k AS (SELECT iso_code, day FROM a UNION SELECT iso_code, day FROM w UNION SELECT iso_code, day FROM s)
SELECT k.iso_code, k.day, a.pm10, a.pm25, w.ph, w.cl, s.solar
FROM k LEFT JOIN a USING (iso_code, day) LEFT JOIN w USING (iso_code, day) LEFT JOIN s USING (iso_code, day)"""

SOLAR_VS_CONSUMPTION_BY_METRO_MONTH_SQL = f"""WITH {_SOLAR}, {_ELEC},
s AS (SELECT isocode AS iso_code, strftime(date, '%Y-%m') AS month, {_sum('amgo', 'solar_generation')}
      FROM solar_mart GROUP BY 1, 2),
e AS (SELECT ISO_CODE AS iso_code, split_part(year_month, '-', 1) || '-' || lpad(split_part(year_month, '-', 2), 2, '0') AS month,
             {_sum('total_usage', 'household_usage')}
      FROM elec_mart WHERE ISO_CODE IS NOT NULL GROUP BY 1, 2)
SELECT s.iso_code, s.month, s.solar_generation, e.household_usage,
       CASE WHEN e.household_usage <> 0 THEN s.solar_generation / e.household_usage END AS ratio
FROM s JOIN e USING (iso_code, month)"""

METRO_VOCABULARY_CONFORM_SQL = f"""WITH {_SOLAR}, {_ELEC},
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro),
air_v AS (SELECT air_name AS s, min(metro) AS official FROM metros WHERE air_name IS NOT NULL GROUP BY 1),
water_v AS (SELECT metro AS s, min(metro) AS official FROM metros WHERE metro IS NOT NULL GROUP BY 1),
solar_v AS (SELECT solar_name AS s, min(metro) AS official FROM metros WHERE solar_name IS NOT NULL GROUP BY 1),
parts AS (
  SELECT 'air' AS feed, c.raw, v.official, c.rows FROM
    (SELECT sidoName AS raw, COUNT(*) AS rows FROM air_feed GROUP BY 1) c LEFT JOIN air_v v ON v.s = c.raw
  UNION ALL
  SELECT 'water', c.raw, v.official, c.rows FROM
    (SELECT split_part(fcltyAddr, ' ', 1) AS raw, COUNT(*) AS rows FROM water_feed GROUP BY 1) c LEFT JOIN water_v v ON v.s = c.raw
  UNION ALL
  SELECT 'solar', c.raw, v.official, c.rows FROM
    (SELECT regionNm AS raw, COUNT(*) AS rows FROM solar_mapped GROUP BY 1) c LEFT JOIN solar_v v ON v.s = c.raw
  UNION ALL
  SELECT 'electricity', c.raw, v.metro, c.rows FROM
    (SELECT json_extract_string(j, '$.metro') AS raw, COUNT(*) AS rows FROM elec_entries GROUP BY 1) c
    LEFT JOIN elec_vocab v ON v.raw = c.raw
)
SELECT p.feed, p.raw, p.official, i.iso_code, p.rows FROM parts p LEFT JOIN iso i ON i.metro = p.official"""

REQUEST_WINDOWS_SQL = """
WITH w AS (SELECT response_id, min(fetched_at) AS f FROM water_feed GROUP BY 1),
i AS (SELECT response_id, min(fetched_at) AS f FROM plant_samples WHERE page_no = 1 GROUP BY 1)
SELECT 'water' AS feed, response_id AS run_id,
  date_trunc('hour', timezone('Asia/Seoul', f)) - INTERVAL 1 HOUR AS start_time,
  date_trunc('hour', timezone('Asia/Seoul', f)) AS end_time
FROM w
UNION ALL
SELECT 'industrial', response_id,
  CAST(CAST(timezone('Asia/Seoul', f) AS DATE) - INTERVAL 8 MONTH AS TIMESTAMP),
  CAST(CAST(timezone('Asia/Seoul', f) AS DATE) AS TIMESTAMP)
FROM i
UNION ALL
SELECT 'solar', request_id, CAST(logical_date - INTERVAL 29 DAY AS TIMESTAMP), CAST(logical_date - INTERVAL 29 DAY AS TIMESTAMP)
FROM solar_responses"""

FEED_LATENESS_REPORT_SQL = f"""WITH {AIR_HISTORY_CTE}, {WATER_HISTORY_CTE.replace("iso AS (", "water_iso AS (")},
t AS (
  SELECT 'air' AS feed, datetime AS t, fetched_at FROM air_clean
  UNION ALL SELECT 'water', datetime, fetched_at FROM water_clean
)
SELECT feed, CAST(floor((epoch_us(timezone('Asia/Seoul', fetched_at)) - epoch_us(t)) / 3600000000.0) AS BIGINT) AS lateness_hours,
       COUNT(*) AS rows
FROM t WHERE t IS NOT NULL GROUP BY 1, 2"""
