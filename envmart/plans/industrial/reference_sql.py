"""Reference SQL (DuckDB dialect) stating what the industrial water jobs return."""

PLANTS_CTE = """
plants AS (
  SELECT l.fltplt, l.fltpltnm, a.address, a.add_code
  FROM plant_list l JOIN plant_addresses a ON a.plant_name = l.fltpltnm
)"""

WATER_PLANTS_DIMENSION_SQL = f"WITH {PLANTS_CTE} SELECT * FROM plants"


def _num(c: str, alias: str) -> str:
    return f"CASE WHEN {c} = '' THEN NULL ELSE TRY_CAST({c} AS DOUBLE) END AS \"{alias}\""


INDUSTRIAL_DAILY_CTE = PLANTS_CTE + f""",
daily AS (
  SELECT s.response_id, max(s.fetched_at) OVER (PARTITION BY s.response_id) AS batch_at, CAST(strptime(s.mesurede, '%Y%m%d') AS DATE) AS mesurede,
    {_num('s.item1', 'temperature')}, {_num('s.item3', 'pH')}, {_num('s.item5', 'NTU')},
    {_num('s.item7', 'electrical_conductivity')}, {_num('s.item9', 'alkalinity')},
    p.fltplt, p.fltpltnm, p.address, p.add_code
  FROM plant_samples s JOIN (SELECT DISTINCT * FROM plants) p ON p.fltplt = s.fcode
  WHERE s.cadence = 'daily'
),
daily_history AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY mesurede, fltpltnm ORDER BY batch_at, response_id) AS rk FROM daily
  ) WHERE rk = 1
)"""

INDUSTRIAL_WATER_DAILY_LOAD_SQL = f"""WITH {INDUSTRIAL_DAILY_CTE}
SELECT mesurede, temperature, pH, NTU, electrical_conductivity, alkalinity, fltplt, fltpltnm, address, add_code
FROM daily_history"""


def _mean(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT({c}), 0) AS {c}"


INDUSTRIAL_WEEKLY_BY_PLANT_SQL = f"""WITH {INDUSTRIAL_DAILY_CTE}
SELECT fltplt, CAST(date_trunc('week', mesurede) AS DATE) AS week, min(fltpltnm) AS fltpltnm,
  {_mean('temperature')}, {_mean('pH')}, {_mean('NTU')}, {_mean('electrical_conductivity')}, {_mean('alkalinity')},
  COUNT(*) AS samples
FROM daily_history GROUP BY 1, 2"""

INDUSTRIAL_PAGE_REQUESTS_SQL = """
WITH f AS (
  SELECT response_id, min(fcode) AS fcode, min(cadence) AS cadence, min(total_count) AS total_count,
         min(num_of_rows) AS num_of_rows
  FROM plant_samples WHERE page_no = 1 GROUP BY response_id
)
SELECT response_id, CAST(unnest(range(1, CAST(ceil(total_count / num_of_rows) AS BIGINT) + 1)) AS INTEGER) AS page_no,
       fcode, cadence
FROM f WHERE total_count > 0 AND num_of_rows > 0"""

INDUSTRIAL_REVISIONS_SQL = """
SELECT * FROM (
  SELECT cadence, fcode, mesurede, COUNT(*) AS deliveries,
    COUNT(DISTINCT CAST(timezone('UTC', fetched_at) AS DATE)) AS runs,
    COUNT(DISTINCT (item1, item3, item5, item7, item9)) AS versions
  FROM plant_samples GROUP BY 1, 2, 3
) WHERE versions > 1"""

PLANT_ADDRESS_MISMATCHES_SQL = r"""
WITH l AS (SELECT DISTINCT fltplt, fltpltnm FROM plant_list),
list_side AS (
  SELECT 'list' AS side, fltplt, fltpltnm AS name FROM l
  WHERE fltpltnm NOT IN (SELECT plant_name FROM plant_addresses)
),
sheet_side AS (
  SELECT 'addresses' AS side, CAST(NULL AS VARCHAR) AS fltplt, plant_name AS name FROM plant_addresses
  WHERE plant_name NOT IN (SELECT fltpltnm FROM plant_list)
)
SELECT side, fltplt, name,
  regexp_replace(name, '[\s\p{Z}]+', '', 'g') IN (SELECT regexp_replace(plant_name, '[\s\p{Z}]+', '', 'g') FROM plant_addresses) AS close_match
FROM list_side
UNION ALL
SELECT side, fltplt, name,
  regexp_replace(name, '[\s\p{Z}]+', '', 'g') IN (SELECT regexp_replace(fltpltnm, '[\s\p{Z}]+', '', 'g') FROM plant_list) AS close_match
FROM sheet_side"""
