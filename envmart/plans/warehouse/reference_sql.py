"""Reference SQL (DuckDB dialect) stating what the figures and checks across feeds return."""

from envmart.plans.air.reference_sql import AIR_HISTORY_CTE
from envmart.plans.energy.reference_sql import BILL_RAW_CTE, ELECTRICITY_RAW_CTE
from envmart.plans.industrial.reference_sql import INDUSTRIAL_DAILY_CTE
from envmart.plans.solar.reference_sql import SOLAR_RAW_CTE
from envmart.plans.water.reference_sql import WATER_HISTORY_CTE

_ISO = "(SELECT metro, min(iso_code) AS iso_code FROM metros WHERE metro IS NOT NULL GROUP BY metro)"
_GRAINS = "(VALUES ('day'), ('week'), ('month')) g(grain)"


def _figures(rows: str, day: str, metro: str, columns: dict[str, str], value: str, grains: str = _GRAINS) -> str:
    """One SELECT for each figure, straight from the rows for each grain."""
    return "\nUNION ALL\n".join(f"""
SELECT i.iso_code, g.grain, CAST(date_trunc(g.grain, CAST({day} AS DATE)) AS DATE) AS start, '{figure}' AS figure, {value.format(c=column)} AS value
FROM {rows} r JOIN {_ISO} i ON i.metro = {metro}, {grains} WHERE {day} IS NOT NULL GROUP BY 1, 2, 3""" for column, figure in columns.items())


_MEAN = 'CAST(SUM(CAST(r."{c}" AS DECIMAL(38, 9))) AS DOUBLE) / NULLIF(COUNT(r."{c}"), 0)'
_SUM = 'CAST(SUM(CAST(r."{c}" AS DECIMAL(38, 9))) AS DOUBLE)'
_MONTH = "strptime(r.year_month || '-1', '%Y-%m-%d')"
_same = lambda *names: {n: n for n in names}

REGIONAL_DASHBOARD_FIGURES_SQL = f"""
WITH air AS (WITH {AIR_HISTORY_CTE} SELECT * FROM air_history),
water AS (WITH {WATER_HISTORY_CTE} SELECT * FROM water_history),
plant AS (WITH {INDUSTRIAL_DAILY_CTE} SELECT * FROM daily_history),
solar AS (WITH {SOLAR_RAW_CTE} SELECT * FROM solar_mart),
elec AS (WITH {ELECTRICITY_RAW_CTE} SELECT * FROM elec_mart),
bill AS (WITH {BILL_RAW_CTE} SELECT * FROM bill_mart)
SELECT * FROM ({" UNION ALL ".join([
    _figures("air", "r.datetime", "r.metro", _same("so2", "co", "o3", "no2", "pm10", "pm25"), _MEAN),
    _figures("water", "r.datetime", "split_part(r.facultyAddr, ' ', 1)", _same("cl", "pH", "tb"), _MEAN),
    _figures("plant", "r.mesurede", "split_part(r.address, ' ', 1)", _same("alkalinity"), _MEAN),
    _figures("solar", "r.date", "r.metro", {"amgo": "solar"}, _SUM),
    _figures("elec", _MONTH, "r.metro", {"total_usage": "household_usage"}, _SUM, "(VALUES ('month')) g(grain)"),
    _figures("bill", _MONTH, "r.metro", {"electricity": "apartment_electricity"}, _SUM, "(VALUES ('month')) g(grain)"),
])}) WHERE value IS NOT NULL"""


def _checks(name: str, rows: str, keys: list[str], metro: str, measures: list[str]) -> str:
    null = " OR ".join(f"r.{k} IS NULL" for k in keys)
    tests = {
        "null_key": null, "repeated_key": f"NOT ({null}) AND n > 1", "no_region": "iso_code IS NULL",
        "no_value": " AND ".join(f"r.{m} IS NULL" for m in measures),
    }
    return " UNION ALL ".join(f"""
SELECT '{name}' AS table_name, '{check}' AS check_name, COUNT(*) AS rows, COUNT(*) FILTER (WHERE {test}) AS failed
FROM (SELECT *, COUNT(*) OVER (PARTITION BY {", ".join(keys)}) AS n FROM {rows}) r LEFT JOIN {_ISO} i ON i.metro = {metro}""" for check, test in tests.items())


MART_SOURCE_CHECK_SQL = f"""
WITH air AS (WITH {AIR_HISTORY_CTE} SELECT * FROM air_history),
water AS (WITH {WATER_HISTORY_CTE} SELECT * FROM water_history),
solar AS (WITH {SOLAR_RAW_CTE} SELECT * FROM solar_raw),
elec AS (WITH {ELECTRICITY_RAW_CTE} SELECT * FROM elec_raw),
bill AS (WITH {BILL_RAW_CTE} SELECT b.*, split_part(d.name, ' ', 1) AS metro FROM bill_raw b LEFT JOIN districts d ON d.code = b.district_code)
{" UNION ALL ".join([
    _checks("air_quality_load", "air", ["datetime", "stationCode"], "r.metro", ["so2", "co", "o3", "no2", "pm10", "pm25"]),
    _checks("water_pollutants_load", "water", ["datetime", "facultyCode"], "split_part(r.facultyAddr, ' ', 1)", ["cl", "pH", "tb"]),
    _checks("solar_generation_load", "solar", ["date", "hour", "metro"], "r.metro", ["amgo"]),
    _checks("electricity_consumption_load", "elec", ["metro", "city", "year_month"], "r.metro", ["house_count", "power_use", "bill"]),
    _checks("energy_bill_load", "bill", ["year_month", "district_code"], "r.metro", ["electricity", "heat", "water_cool", "water_hot"]),
])}"""
