"""Reference SQL (DuckDB dialect) stating what the air jobs return.

Each constant reads the feed tables as views named after them (``air_feed``,
``metros``) and computes the same result as the matching job by a different
route (window functions instead of the semi join). Tests compare the two.
"""

#: Cleaned station records with batch lineage.
AIR_CLEANED_CTE = """
air_vocab AS (
  SELECT air_name, min(metro) AS metro FROM metros WHERE air_name IS NOT NULL GROUP BY air_name
),
air_clean AS (
  SELECT f.response_id, f.fetched_at, max(f.fetched_at) OVER (PARTITION BY f.response_id) AS batch_at,
    CASE WHEN f.dataTime LIKE '% 24:00'
         THEN strptime(substr(f.dataTime, 1, 10) || ' 00:00', '%Y-%m-%d %H:%M') + INTERVAL 1 DAY
         ELSE strptime(f.dataTime, '%Y-%m-%d %H:%M') END AS datetime,
    v.metro, f.stationName, f.stationCode,
    CASE WHEN f.so2Value IN ('-', '') THEN NULL ELSE TRY_CAST(f.so2Value AS DOUBLE) END AS so2,
    CASE WHEN f.coValue IN ('-', '') THEN NULL ELSE TRY_CAST(f.coValue AS DOUBLE) END AS co,
    CASE WHEN f.o3Value IN ('-', '') THEN NULL ELSE TRY_CAST(f.o3Value AS DOUBLE) END AS o3,
    CASE WHEN f.no2Value IN ('-', '') THEN NULL ELSE TRY_CAST(f.no2Value AS DOUBLE) END AS no2,
    CASE WHEN f.pm10Value IN ('-', '') THEN NULL ELSE TRY_CAST(f.pm10Value AS DOUBLE) END AS pm10,
    CASE WHEN f.pm25Value IN ('-', '') THEN NULL ELSE TRY_CAST(f.pm25Value AS DOUBLE) END AS pm25
  FROM air_feed f LEFT JOIN air_vocab v ON v.air_name = f.sidoName
)"""

#: The insert-only history: rows of the earliest batch per key, plus NULL-key rows.
AIR_HISTORY_CTE = AIR_CLEANED_CTE + """,
air_ranked AS (
  SELECT *, rank() OVER (PARTITION BY datetime, stationCode ORDER BY batch_at, response_id) AS rk
  FROM air_clean WHERE datetime IS NOT NULL AND stationCode IS NOT NULL
),
air_history AS (
  SELECT * EXCLUDE (rk) FROM air_ranked WHERE rk = 1
  UNION ALL
  SELECT * FROM air_clean WHERE datetime IS NULL OR stationCode IS NULL
),
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro)"""

_COLS = "datetime, metro, stationName, stationCode, so2, co, o3, no2, pm10, pm25"


def _mean(c: str, alias: str | None = None) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT({c}), 0) AS {alias or 'avg_' + c}"


_AVGS = ", ".join(_mean(m) for m in ["so2", "co", "o3", "no2", "pm10", "pm25"])

AIR_QUALITY_LOAD_SQL = f"WITH {AIR_HISTORY_CTE} SELECT {_COLS} FROM air_history"

AIR_LANDING_BATCHES_SQL = f"""WITH {AIR_CLEANED_CTE}
SELECT strftime(timezone('Asia/Seoul', fetched_at), '%Y-%m-%d_%H') AS batch_id, {_COLS} FROM air_clean"""

AIR_QUALITY_CURRENT_BY_METRO_SQL = f"""WITH {AIR_HISTORY_CTE},
latest AS (SELECT response_id FROM air_feed ORDER BY fetched_at DESC, response_id DESC LIMIT 1)
SELECT i.iso_code AS ISO_3166_2_CODE, c.datetime, c.metro, {_AVGS}
FROM air_clean c JOIN iso i ON i.metro = c.metro
WHERE c.response_id = (SELECT response_id FROM latest) AND c.datetime IS NOT NULL
GROUP BY i.iso_code, c.datetime, c.metro"""

AIR_QUALITY_TOTAL_BY_METRO_SQL = f"""WITH {AIR_HISTORY_CTE}
SELECT h.datetime, h.metro, h.stationName, h.stationCode, h.so2, h.co, h.o3, h.no2, h.pm10, h.pm25,
       i.iso_code AS ISO_3166_2_CODE
FROM air_history h JOIN iso i ON i.metro = h.metro
WHERE CAST(h.datetime AS DATE) > DATE '2024-01-28' - INTERVAL 7 DAY
ORDER BY h.datetime"""

AIR_HOURLY_REFRESH_SQL = f"""WITH {AIR_HISTORY_CTE}
SELECT c.response_id, i.iso_code AS ISO_3166_2_CODE, c.datetime, c.metro, {_AVGS}
FROM air_clean c JOIN iso i ON i.metro = c.metro
WHERE c.datetime IS NOT NULL
GROUP BY c.response_id, i.iso_code, c.datetime, c.metro"""

AIR_HOURLY_METRO_MEANS_SQL = f"""WITH {AIR_HISTORY_CTE}
SELECT i.iso_code AS ISO_3166_2_CODE, h.datetime, h.metro, {_AVGS}, COUNT(*) AS readings
FROM air_history h LEFT JOIN iso i ON i.metro = h.metro
WHERE h.datetime IS NOT NULL AND h.metro IS NOT NULL
GROUP BY i.iso_code, h.datetime, h.metro"""


def _rollup(period_expr: str, name: str) -> str:
    return f"""WITH {AIR_HISTORY_CTE}
SELECT i.iso_code AS ISO_3166_2_CODE, h.metro, {period_expr} AS {name}, {_AVGS}, COUNT(*) AS readings
FROM air_history h LEFT JOIN iso i ON i.metro = h.metro
WHERE h.datetime IS NOT NULL AND h.metro IS NOT NULL
GROUP BY i.iso_code, h.metro, {period_expr}"""


AIR_DAILY_BY_METRO_SQL = _rollup("CAST(h.datetime AS DATE)", "day")
AIR_WEEKLY_BY_METRO_SQL = _rollup("CAST(date_trunc('week', CAST(h.datetime AS DATE)) AS DATE)", "week")
AIR_MONTHLY_BY_METRO_SQL = _rollup("CAST(date_trunc('month', CAST(h.datetime AS DATE)) AS DATE)", "month")

AIR_WORST_HOURS_BY_METRO_SQL = f"""WITH {AIR_HISTORY_CTE},
hourly AS (
  SELECT h.metro, h.datetime, {_mean('pm10')}
  FROM air_history h WHERE h.datetime IS NOT NULL AND h.metro IS NOT NULL GROUP BY h.metro, h.datetime
),
ranked AS (
  SELECT metro, CAST(row_number() OVER (PARTITION BY metro ORDER BY avg_pm10 DESC, datetime ASC) AS INTEGER) AS rank,
         datetime, avg_pm10
  FROM hourly WHERE avg_pm10 IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 5"""

AIR_EXCEEDANCE_DAYS_BY_STATION_SQL = f"""WITH {AIR_HISTORY_CTE},
g AS (
  SELECT stationCode, CAST(datetime AS DATE) AS day,
    COUNT(DISTINCT CASE WHEN pm10 > 80 THEN datetime END) AS pm10_hours,
    COUNT(DISTINCT CASE WHEN pm25 > 35 THEN datetime END) AS pm25_hours
  FROM air_history WHERE datetime IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM g WHERE pm10_hours > 0 OR pm25_hours > 0"""

AIR_STATION_COMPLETENESS_SQL = f"""WITH {AIR_HISTORY_CTE}
SELECT stationCode,
  COUNT(DISTINCT CASE WHEN datetime BETWEEN TIMESTAMP '2024-01-01 01:00:00' AND TIMESTAMP '2024-02-01 00:00:00'
                      THEN datetime END) AS hours,
  COUNT(DISTINCT CASE WHEN datetime BETWEEN TIMESTAMP '2024-01-01 01:00:00' AND TIMESTAMP '2024-02-01 00:00:00'
                      THEN datetime END) / 744.0 AS completeness,
  min(datetime) AS first_seen, max(datetime) AS last_seen
FROM air_history GROUP BY stationCode"""

AIR_STATION_LATEST_SQL = f"""WITH {AIR_HISTORY_CTE},
l AS (SELECT stationCode, max(datetime) AS latest FROM air_history WHERE datetime IS NOT NULL GROUP BY 1)
SELECT h.stationCode, l.latest, COUNT(*) AS rows_at_latest, min(h.metro) AS metro, min(h.pm10) AS pm10
FROM air_history h JOIN l ON l.stationCode = h.stationCode AND l.latest = h.datetime
GROUP BY h.stationCode, l.latest"""

AIR_CONFLICTING_REDELIVERIES_SQL = f"""WITH {AIR_CLEANED_CTE},
g AS (
  SELECT datetime, stationCode, COUNT(*) AS deliveries, COUNT(DISTINCT response_id) AS batches,
    COUNT(DISTINCT (so2, co, o3, no2, pm10, pm25)) AS readings,
    arg_min(response_id, (batch_at, response_id)) AS first_batch
  FROM air_clean WHERE datetime IS NOT NULL AND stationCode IS NOT NULL GROUP BY 1, 2
)
SELECT * FROM g WHERE readings > 1"""

AIR_FEED_QUALITY_REPORT_SQL = """
SELECT sidoName, day, COUNT(*) AS rows, CAST(SUM(d) AS BIGINT) AS dash_cells, CAST(SUM(e) AS BIGINT) AS empty_cells,
       COUNT(*) FILTER (WHERE f) AS flagged_rows
FROM (
  SELECT sidoName,
    CAST(CASE WHEN dataTime LIKE '% 24:00'
         THEN strptime(substr(dataTime, 1, 10) || ' 00:00', '%Y-%m-%d %H:%M') + INTERVAL 1 DAY
         ELSE strptime(dataTime, '%Y-%m-%d %H:%M') END AS DATE) AS day,
    coalesce((so2Value = '-')::INT, 0) + coalesce((coValue = '-')::INT, 0) + coalesce((o3Value = '-')::INT, 0)
      + coalesce((no2Value = '-')::INT, 0) + coalesce((pm10Value = '-')::INT, 0)
      + coalesce((pm25Value = '-')::INT, 0) AS d,
    coalesce(so2Value = '', TRUE)::INT + coalesce(coValue = '', TRUE)::INT + coalesce(o3Value = '', TRUE)::INT
      + coalesce(no2Value = '', TRUE)::INT + coalesce(pm10Value = '', TRUE)::INT
      + coalesce(pm25Value = '', TRUE)::INT AS e,
    (so2Flag IS NOT NULL OR coFlag IS NOT NULL OR o3Flag IS NOT NULL OR no2Flag IS NOT NULL
     OR pm10Flag IS NOT NULL OR pm25Flag IS NOT NULL) AS f
  FROM air_feed
) GROUP BY sidoName, day"""

AIR_REJECTED_ROWS_SQL = r"""
WITH names AS (SELECT DISTINCT air_name FROM metros WHERE air_name IS NOT NULL),
r AS (
  SELECT f.response_id, f.stationCode, f.dataTime, f.sidoName,
    CASE WHEN f.dataTime IS NULL THEN 'no_time'
         WHEN n.air_name IS NULL THEN 'unknown_metro'
         WHEN (f.so2Value NOT IN ('', '-') AND NOT regexp_full_match(f.so2Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (f.coValue NOT IN ('', '-') AND NOT regexp_full_match(f.coValue, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (f.o3Value NOT IN ('', '-') AND NOT regexp_full_match(f.o3Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (f.no2Value NOT IN ('', '-') AND NOT regexp_full_match(f.no2Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (f.pm10Value NOT IN ('', '-') AND NOT regexp_full_match(f.pm10Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
           OR (f.pm25Value NOT IN ('', '-') AND NOT regexp_full_match(f.pm25Value, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
         THEN 'bad_value' END AS reason
  FROM air_feed f LEFT JOIN names n ON n.air_name = f.sidoName
)
SELECT * FROM r WHERE reason IS NOT NULL"""

AIR_READING_VERSIONS_SQL = f"""WITH {AIR_CLEANED_CTE},
deliveries AS (
  SELECT datetime, stationCode, fetched_at, max(so2) AS so2, max(co) AS co, max(o3) AS o3, max(no2) AS no2, max(pm10) AS pm10, max(pm25) AS pm25
  FROM air_clean WHERE datetime IS NOT NULL GROUP BY 1, 2, 3
),
marked AS (
  SELECT *, row(so2, co, o3, no2, pm10, pm25) AS v, row_number() OVER w AS place, lag(row(so2, co, o3, no2, pm10, pm25)) OVER w AS p
  FROM deliveries WINDOW w AS (PARTITION BY datetime, stationCode ORDER BY fetched_at)
),
runs AS (
  SELECT *, sum(CASE WHEN place = 1 OR v IS DISTINCT FROM p THEN 1 ELSE 0 END) OVER (PARTITION BY datetime, stationCode ORDER BY fetched_at) AS version
  FROM marked
),
versions AS (
  SELECT datetime, stationCode, version, min(fetched_at) AS valid_from, any_value(v) AS v, count(*) AS deliveries,
    max(so2) AS so2, max(co) AS co, max(o3) AS o3, max(no2) AS no2, max(pm10) AS pm10, max(pm25) AS pm25
  FROM runs GROUP BY 1, 2, 3
)
SELECT datetime, stationCode, valid_from, lead(valid_from) OVER (PARTITION BY datetime, stationCode ORDER BY version) AS valid_to,
       so2, co, o3, no2, pm10, pm25, deliveries
FROM versions"""

AIR_STATION_METRO_CHANGES_SQL = """
SELECT stationCode, sidoName, COUNT(DISTINCT response_id) AS responses, COUNT(*) AS rows, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM air_feed f
WHERE sidoName IS NOT NULL AND stationCode IN (
  SELECT a.stationCode FROM (SELECT DISTINCT stationCode, sidoName, response_id FROM air_feed WHERE sidoName IS NOT NULL) a
  GROUP BY a.stationCode HAVING COUNT(DISTINCT sidoName) > 1 AND COUNT(DISTINCT response_id) > 1
)
GROUP BY 1, 2"""
