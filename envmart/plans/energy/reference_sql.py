"""Reference SQL (DuckDB dialect) stating what the electricity and bill jobs return."""

ELECTRICITY_RAW_CTE = """
elec_vocab AS (
  SELECT metro AS raw, metro FROM metros WHERE air_name IS NOT NULL AND metro <> '강원특별자치도'
  UNION ALL SELECT '강원도', '강원특별자치도'
),
elec_entries AS (
  SELECT unnest(json_extract(body, '$.data[*]')) AS j FROM electricity_responses
  WHERE json_type(json_extract(body, '$.data')) = 'ARRAY'
),
elec_raw AS (
  SELECT v.metro, json_extract_string(e.j, '$.city') AS city,
    json_extract_string(e.j, '$.year') || '-' || json_extract_string(e.j, '$.month') AS year_month,
    TRY_CAST(json_extract_string(e.j, '$.houseCnt') AS BIGINT) AS house_count,
    TRY_CAST(json_extract_string(e.j, '$.powerUsage') AS DOUBLE) AS power_use,
    TRY_CAST(json_extract_string(e.j, '$.bill') AS DOUBLE) AS bill
  FROM elec_entries e LEFT JOIN elec_vocab v ON v.raw = json_extract_string(e.j, '$.metro')
),
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro),
elec_mart AS (
  SELECT i.iso_code AS ISO_CODE, r.*, round_even(r.house_count * r.power_use * 100, 0) / 100 AS total_usage
  FROM elec_raw r LEFT JOIN iso i ON i.metro = r.metro
)"""

ELECTRICITY_CONSUMPTION_LOAD_SQL = f"WITH {ELECTRICITY_RAW_CTE} SELECT * FROM elec_raw"

ELECTRICITY_CONSUMPTION_MART_SQL = f"WITH {ELECTRICITY_RAW_CTE} SELECT * FROM elec_mart"

ELECTRICITY_PER_HOUSEHOLD_BY_METRO_SQL = f"""WITH {ELECTRICITY_RAW_CTE}
SELECT ISO_CODE, metro, year_month, households, usage,
       CASE WHEN households <> 0 THEN usage / households END AS usage_per_household
FROM (
  SELECT ISO_CODE, metro, year_month, CAST(SUM(house_count) AS BIGINT) AS households,
         CAST(SUM(CAST(total_usage AS DECIMAL(38, 9))) AS DOUBLE) AS usage
  FROM elec_mart WHERE metro IS NOT NULL GROUP BY 1, 2, 3
)"""

ELECTRICITY_MONTH_OVER_MONTH_SQL = f"""WITH {ELECTRICITY_RAW_CTE},
r AS (
  SELECT *, CAST(split_part(year_month, '-', 1) AS INTEGER) * 12 + CAST(split_part(year_month, '-', 2) AS INTEGER) - 1 AS m
  FROM elec_raw WHERE metro IS NOT NULL
),
p AS (
  SELECT metro, city, m + 1 AS m,
         CAST(SUM(CAST(power_use AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT(power_use), 0) AS prev_power_use
  FROM r GROUP BY metro, city, m
)
SELECT r.metro, r.city, r.year_month, r.power_use, p.prev_power_use, r.power_use - p.prev_power_use AS change
FROM r LEFT JOIN p ON p.metro = r.metro AND p.city IS NOT DISTINCT FROM r.city AND p.m = r.m"""

ELECTRICITY_YEARLY_BY_METRO_SQL = f"""WITH {ELECTRICITY_RAW_CTE}
SELECT ISO_CODE, metro, CAST(split_part(year_month, '-', 1) AS INTEGER) AS year,
       CAST(SUM(CAST(total_usage AS DECIMAL(38, 9))) AS DOUBLE) AS total_usage,
       COUNT(DISTINCT year_month) AS months, COUNT(*) AS rows
FROM elec_mart WHERE metro IS NOT NULL GROUP BY 1, 2, 3"""

ELECTRICITY_CITY_TOP_USAGE_SQL = f"""WITH {ELECTRICITY_RAW_CTE},
r AS (
  SELECT metro, year_month,
    CAST(row_number() OVER (PARTITION BY metro, year_month ORDER BY power_use DESC, city ASC) AS INTEGER) AS rank,
    city, power_use
  FROM elec_raw WHERE metro IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3"""

ELECTRICITY_REQUEST_GRID_SQL = """
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, CAST(c.elec_code AS INTEGER) AS metro_code
FROM (SELECT DISTINCT elec_code FROM metros WHERE elec_code IS NOT NULL) c,
     (SELECT unnest(range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS m)"""

# The XML check below relies on well-formed answers whenever status and content type are right.
BILL_RAW_CTE = r"""
bill_ok AS (
  SELECT *, status = 200 AND content_type = 'application/xml' AND body IS NOT NULL AS ok FROM bill_responses
),
bill_first AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY year_month, district_code ORDER BY attempt) AS rn
    FROM bill_ok WHERE ok
  ) WHERE rn = 1
),
bill_items AS (
  SELECT year_month, district_code, unnest(regexp_extract_all(body, '(?s)<item(?:\s[^>]*)?(?:/>|>.*?</item>)')) AS item
  FROM bill_first
),
bill_raw AS (
  SELECT year_month, district_code,
    TRY_CAST(NULLIF(trim(regexp_extract(item, '(?s)<elect>(.*?)</elect>', 1)), '') AS BIGINT) AS electricity,
    TRY_CAST(NULLIF(trim(regexp_extract(item, '(?s)<heat>(.*?)</heat>', 1)), '') AS BIGINT) AS heat,
    TRY_CAST(NULLIF(trim(regexp_extract(item, '(?s)<waterCool>(.*?)</waterCool>', 1)), '') AS BIGINT) AS water_cool,
    TRY_CAST(NULLIF(trim(regexp_extract(item, '(?s)<waterHot>(.*?)</waterHot>', 1)), '') AS BIGINT) AS water_hot
  FROM bill_items
),
iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro),
bill_named AS (
  SELECT substr(b.year_month, 1, 4) || '-' || substr(b.year_month, 5, 2) AS year_month, b.district_code,
    CASE WHEN d.name IS NULL THEN NULL ELSE split_part(d.name, ' ', 1) END AS metro,
    CASE WHEN strpos(d.name, ' ') > 0 THEN substr(d.name, strpos(d.name, ' ') + 1) END AS city,
    b.electricity, b.heat, b.water_cool, b.water_hot
  FROM bill_raw b LEFT JOIN (SELECT code, min(name) AS name FROM districts GROUP BY code) d ON d.code = b.district_code
),
bill_mart AS (
  SELECT i.iso_code AS ISO_CODE, n.metro, n.city, n.year_month, n.electricity, n.heat, n.water_cool, n.water_hot
  FROM bill_named n LEFT JOIN iso i ON i.metro = n.metro
  WHERE NOT CAST(n.district_code AS VARCHAR) LIKE '%000'
    AND n.electricity IS NOT NULL AND n.heat IS NOT NULL AND n.water_cool IS NOT NULL AND n.water_hot IS NOT NULL
)"""

ENERGY_BILL_LOAD_SQL = f"WITH {BILL_RAW_CTE} SELECT * FROM bill_raw"

ENERGY_BILL_MART_SQL = f"WITH {BILL_RAW_CTE} SELECT * FROM bill_mart"

BILL_MONTHLY_BY_METRO_SQL = f"""WITH {BILL_RAW_CTE}
SELECT ISO_CODE, metro, year_month, CAST(SUM(electricity) AS BIGINT) AS electricity, CAST(SUM(heat) AS BIGINT) AS heat,
       CAST(SUM(water_cool) AS BIGINT) AS water_cool, CAST(SUM(water_hot) AS BIGINT) AS water_hot, COUNT(*) AS districts
FROM bill_mart WHERE metro IS NOT NULL GROUP BY 1, 2, 3"""

BILL_TOP_DISTRICTS_SQL = f"""WITH {BILL_RAW_CTE},
r AS (
  SELECT ISO_CODE, metro, year_month,
    CAST(row_number() OVER (PARTITION BY metro, year_month ORDER BY electricity DESC, city ASC NULLS LAST) AS INTEGER) AS rank,
    city, electricity
  FROM bill_mart WHERE metro IS NOT NULL
)
SELECT * FROM r WHERE rank <= 3"""

BILL_FETCH_OUTCOMES_SQL = """
WITH a AS (
  SELECT *, status = 200 AND content_type = 'application/xml' AND body IS NOT NULL AS ok,
    CASE WHEN status = 200 AND content_type <> 'application/xml' THEN 'content_type'
         WHEN status = 200 THEN 'parse' ELSE 'http_' || CAST(status AS VARCHAR) END AS failure
  FROM bill_responses
)
SELECT year_month, district_code, CAST(COUNT(*) AS INTEGER) AS attempts, bool_or(ok) AS ok,
  CAST(coalesce(arg_min(status, attempt) FILTER (WHERE ok), arg_max(status, attempt)) AS INTEGER) AS final_status,
  CASE WHEN bool_or(ok) THEN NULL ELSE arg_max(failure, attempt) END AS error
FROM a GROUP BY 1, 2"""

BILL_REQUEST_GRID_SQL = """
SELECT strftime(m, '%Y%m') AS year_month, d.code AS district_code
FROM districts d, (SELECT unnest(range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)) AS m)"""

DISTRICT_DIMENSION_SQL = """
WITH iso AS (SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro)
SELECT d.code, split_part(d.name, ' ', 1) AS metro,
  CASE WHEN strpos(d.name, ' ') > 0 THEN substr(d.name, strpos(d.name, ' ') + 1) END AS city,
  CAST(d.code AS VARCHAR) LIKE '%000' AS rollup, i.iso_code AS ISO_CODE, d.status
FROM districts d LEFT JOIN iso i ON i.metro = split_part(d.name, ' ', 1)"""

ISO_DIMENSION_SQL = "SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro"
