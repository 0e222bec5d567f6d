"""Reference SQL (DuckDB dialect) stating what the solar jobs return."""

SOLAR_RAW_CTE = """
solar_recs AS (
  SELECT request_id, logical_date, fetched_at,
    unnest(CASE json_type(json_extract(body, '$.response.body.items.item'))
             WHEN 'ARRAY' THEN json_extract(body, '$.response.body.items.item[*]')
             WHEN 'OBJECT' THEN [json_extract(body, '$.response.body.items.item')]
             ELSE [] END) AS j
  FROM solar_responses
),
solar_vocab AS (
  SELECT solar_name, min(metro) AS metro, min(solar_code) AS solar_code FROM metros
  WHERE solar_name IS NOT NULL GROUP BY solar_name
),
solar_mapped AS (
  SELECT r.*, json_extract_string(r.j, '$.regionNm') AS regionNm, v.solar_name, v.metro, v.solar_code
  FROM solar_recs r LEFT JOIN solar_vocab v ON v.solar_name = json_extract_string(r.j, '$.regionNm')
),
solar_bad AS (SELECT DISTINCT request_id FROM solar_mapped WHERE solar_name IS NULL),
solar_raw AS (
  SELECT m.request_id, m.fetched_at,
    lpad(CAST(CAST(json_extract_string(m.j, '$.tradeNo') AS INTEGER) % 24 AS VARCHAR), 2, '0') || ':00:00' AS hour,
    CAST(strptime(json_extract_string(m.j, '$.tradeYmd'), '%Y%m%d') AS DATE) AS date,
    m.metro, TRY_CAST(json_extract_string(m.j, '$.amgo') AS DOUBLE) AS amgo, CAST(m.solar_code AS BIGINT) AS region_code
  FROM solar_mapped m WHERE m.request_id NOT IN (SELECT request_id FROM solar_bad)
),
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro),
solar_mart AS (
  SELECT r.hour, r.date, r.metro, r.amgo, r.region_code, i.iso_code AS isocode
  FROM solar_raw r JOIN iso i ON i.metro = r.metro
)"""

SOLAR_GENERATION_LOAD_SQL = f"WITH {SOLAR_RAW_CTE} SELECT hour, date, metro, amgo, region_code FROM solar_raw"

SOLAR_CSV_POSITIONAL_LOAD_SQL = SOLAR_GENERATION_LOAD_SQL

SOLAR_GENERATION_MART_SQL = f"WITH {SOLAR_RAW_CTE} SELECT * FROM solar_mart"

SOLAR_IDEMPOTENT_LOAD_SQL = f"""WITH {SOLAR_RAW_CTE}
SELECT hour, date, metro, amgo, region_code FROM (
  SELECT *, rank() OVER (PARTITION BY date, hour, metro ORDER BY fetched_at, request_id) AS rk FROM solar_raw
) WHERE rk = 1 OR date IS NULL OR hour IS NULL OR metro IS NULL"""

SOLAR_DAILY_BY_METRO_SQL = f"""WITH {SOLAR_RAW_CTE}
SELECT isocode, metro, date, CAST(SUM(CAST(amgo AS DECIMAL(38, 9))) AS DOUBLE) AS generation, COUNT(*) AS hours
FROM solar_mart GROUP BY 1, 2, 3"""

SOLAR_PEAK_HOUR_BY_METRO_SQL = f"""WITH {SOLAR_RAW_CTE},
m AS (
  SELECT metro, hour, min(isocode) AS isocode,
         CAST(SUM(CAST(amgo AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT(amgo), 0) AS mean_amgo
  FROM solar_mart GROUP BY metro, hour
)
SELECT metro, isocode, hour AS peak_hour, mean_amgo FROM (
  SELECT *, row_number() OVER (PARTITION BY metro ORDER BY mean_amgo DESC, hour ASC) AS rn
  FROM m WHERE mean_amgo IS NOT NULL
) WHERE rn = 1"""

SOLAR_DAY_COMPLETENESS_SQL = f"""WITH {SOLAR_RAW_CTE}
SELECT date, rows, pairs,
  CASE WHEN pairs < 408 THEN 'incomplete' WHEN rows > pairs THEN 'duplicated' ELSE 'ok' END AS status
FROM (SELECT date, COUNT(*) AS rows, COUNT(DISTINCT (hour, metro)) AS pairs FROM solar_raw GROUP BY date)"""

SOLAR_REJECTED_BATCHES_SQL = f"""WITH {SOLAR_RAW_CTE}
SELECT request_id, logical_date,
  CASE WHEN bool_or(regionNm IS NULL) THEN list_prepend(NULL, list_sort(list(DISTINCT regionNm) FILTER (WHERE regionNm IS NOT NULL)))
       ELSE list_sort(list(DISTINCT regionNm)) END AS unknown_names
FROM solar_mapped WHERE solar_name IS NULL GROUP BY request_id, logical_date"""


def _solar_rollup(period_expr: str, name: str) -> str:
    return f"""WITH {SOLAR_RAW_CTE}
SELECT isocode, metro, {period_expr} AS {name}, CAST(SUM(CAST(amgo AS DECIMAL(38, 9))) AS DOUBLE) AS generation,
       COUNT(*) AS hours
FROM solar_mart GROUP BY 1, 2, 3"""


SOLAR_WEEKLY_BY_METRO_SQL = _solar_rollup("CAST(date_trunc('week', date) AS DATE)", "week")
SOLAR_MONTHLY_BY_METRO_SQL = _solar_rollup("CAST(date_trunc('month', date) AS DATE)", "month")
