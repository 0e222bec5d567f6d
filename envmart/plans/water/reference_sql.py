"""Reference SQL (DuckDB dialect) stating what the water jobs return."""

WATER_CLEANED_CTE = """
water_clean AS (
  SELECT response_id, fetched_at, max(fetched_at) OVER (PARTITION BY response_id) AS batch_at,
    CASE WHEN occrrncDt IS NULL THEN NULL
         WHEN length(occrrncDt) = 10 AND CAST(substr(occrrncDt, 9, 2) AS INTEGER) BETWEEN 0 AND 24
         THEN strptime(substr(occrrncDt, 1, 8), '%Y%m%d') + to_hours(CAST(substr(occrrncDt, 9, 2) AS INTEGER))
         ELSE error('bad yyyyMMddHH value: ' || occrrncDt) END AS datetime,
    fcltyAddr AS facultyAddr, fcltyMngNm AS facultyName, fcltyMngNo AS facultyCode,
    CASE WHEN clVal IN ('점검중', '') THEN NULL ELSE TRY_CAST(clVal AS DOUBLE) END AS cl,
    CASE WHEN phVal IN ('점검중', '') THEN NULL ELSE TRY_CAST(phVal AS DOUBLE) END AS pH,
    CASE WHEN tbVal IN ('점검중', '') THEN NULL ELSE TRY_CAST(tbVal AS DOUBLE) END AS tb
  FROM water_feed
)"""

WATER_HISTORY_CTE = WATER_CLEANED_CTE + """,
water_ranked AS (
  SELECT *, rank() OVER (PARTITION BY datetime, facultyCode ORDER BY batch_at, response_id) AS rk
  FROM water_clean WHERE datetime IS NOT NULL AND facultyCode IS NOT NULL
),
water_history AS (
  SELECT * EXCLUDE (rk) FROM water_ranked WHERE rk = 1
  UNION ALL
  SELECT * FROM water_clean WHERE datetime IS NULL OR facultyCode IS NULL
),
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro)"""

_COLS = "datetime, facultyAddr, facultyName, facultyCode, cl, pH, tb"


def _mean(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT({c}), 0) AS avg_{c}"


WATER_POLLUTANTS_LOAD_SQL = f"WITH {WATER_HISTORY_CTE} SELECT {_COLS} FROM water_history"

WATER_BACKFILL_SQL = WATER_POLLUTANTS_LOAD_SQL

WATER_POLLUTANTS_CURRENT_BY_METRO_SQL = f"""WITH {WATER_HISTORY_CTE},
latest AS (SELECT response_id FROM water_feed ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
SELECT i.iso_code AS ISO_3166_2_CODE, c.datetime, split_part(c.facultyAddr, ' ', 1) AS metro, c.facultyName,
       c.cl, c.pH, c.tb
FROM water_clean c JOIN iso i ON i.metro = split_part(c.facultyAddr, ' ', 1)
WHERE c.response_id = (SELECT response_id FROM latest)"""

WATER_POLLUTANTS_TOTAL_BY_METRO_SQL = f"""WITH {WATER_HISTORY_CTE}
SELECT h.datetime, split_part(h.facultyAddr, ' ', 1) AS metro, h.facultyName, h.cl, h.pH, h.tb,
       i.iso_code AS ISO_3166_2_CODE
FROM water_history h JOIN iso i ON i.metro = split_part(h.facultyAddr, ' ', 1)
WHERE CAST(h.datetime AS DATE) > DATE '2024-01-28' - INTERVAL 7 DAY
ORDER BY h.datetime"""

WATER_HOURLY_REFRESH_SQL = f"""WITH {WATER_HISTORY_CTE}
SELECT c.response_id, i.iso_code AS ISO_3166_2_CODE, c.datetime, split_part(c.facultyAddr, ' ', 1) AS metro,
       c.facultyName, c.cl, c.pH, c.tb
FROM water_clean c JOIN iso i ON i.metro = split_part(c.facultyAddr, ' ', 1)"""

WATER_DAILY_BY_METRO_SQL = f"""WITH {WATER_HISTORY_CTE}
SELECT i.iso_code AS ISO_3166_2_CODE, split_part(h.facultyAddr, ' ', 1) AS metro, CAST(h.datetime AS DATE) AS day,
       {_mean('cl')}, {_mean('pH')}, {_mean('tb')}, COUNT(*) AS readings
FROM water_history h JOIN iso i ON i.metro = split_part(h.facultyAddr, ' ', 1)
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3"""

WATER_PH_OUT_OF_RANGE_SQL = f"""WITH {WATER_HISTORY_CTE}
SELECT datetime, facultyCode, facultyName, pH, CASE WHEN pH < 5.8 THEN 'low' ELSE 'high' END AS side
FROM water_history WHERE pH < 5.8 OR pH > 8.5"""

WATER_FACILITY_LATEST_SQL = f"""WITH {WATER_HISTORY_CTE},
l AS (SELECT facultyCode, max(datetime) AS latest FROM water_history WHERE datetime IS NOT NULL GROUP BY 1)
SELECT h.facultyCode, l.latest, COUNT(*) AS rows_at_latest, min(h.facultyName) AS facultyName, min(h.pH) AS pH
FROM water_history h JOIN l ON l.facultyCode = h.facultyCode AND l.latest = h.datetime
GROUP BY h.facultyCode, l.latest"""

WATER_FEED_QUALITY_REPORT_SQL = f"""WITH {WATER_CLEANED_CTE}
SELECT metro_prefix, day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE m) AS maintenance_rows,
       CAST(SUM(x) AS BIGINT) AS missing_values
FROM (
  SELECT split_part(f.fcltyAddr, ' ', 1) AS metro_prefix, CAST(c.datetime AS DATE) AS day,
    coalesce(f.clVal = '점검중', FALSE) OR coalesce(f.phVal = '점검중', FALSE) OR coalesce(f.tbVal = '점검중', FALSE) AS m,
    coalesce(f.clVal = '', TRUE)::INT + coalesce(f.phVal = '', TRUE)::INT + coalesce(f.tbVal = '', TRUE)::INT AS x
  FROM (SELECT row_number() OVER () AS rid, * FROM water_feed) f
  JOIN (SELECT row_number() OVER () AS rid, datetime FROM water_clean) c USING (rid)
) GROUP BY 1, 2"""


def _water_rollup(period_expr: str, name: str) -> str:
    return f"""WITH {WATER_HISTORY_CTE}
SELECT i.iso_code AS ISO_3166_2_CODE, split_part(h.facultyAddr, ' ', 1) AS metro, {period_expr} AS {name},
       {_mean('cl')}, {_mean('pH')}, {_mean('tb')}, COUNT(*) AS readings
FROM water_history h JOIN iso i ON i.metro = split_part(h.facultyAddr, ' ', 1)
WHERE h.datetime IS NOT NULL
GROUP BY 1, 2, 3"""


WATER_WEEKLY_BY_METRO_SQL = _water_rollup("CAST(date_trunc('week', CAST(h.datetime AS DATE)) AS DATE)", "week")
WATER_MONTHLY_BY_METRO_SQL = _water_rollup("CAST(date_trunc('month', CAST(h.datetime AS DATE)) AS DATE)", "month")

WATER_STREAM_MARTS_SQL = f"""WITH newest AS (SELECT CAST(timezone('Asia/Seoul', max(fetched_at)) AS DATE) AS as_of FROM water_feed),
rows AS (WITH {WATER_HISTORY_CTE}
  SELECT i.iso_code AS ISO_3166_2_CODE, h.datetime, i.metro, h.facultyName, h.cl, h.pH, h.tb
  FROM water_history h JOIN iso i ON i.metro = split_part(h.facultyAddr, ' ', 1)
)
SELECT 'current' AS mart, * FROM ({WATER_POLLUTANTS_CURRENT_BY_METRO_SQL})
UNION ALL
SELECT 'seven_day' AS mart, rows.* FROM rows, newest WHERE CAST(rows.datetime AS DATE) > newest.as_of - 7"""
