"""The analyses restated as plain SQL over the raw tables, for cross-checking.

Each constant is a complete DuckDB query over views named after the raw
tables (airline_codes, airport_codes, state_codes, flight_records,
county_reports). It redoes the whole load in SQL, validation, matching and
key fan-out included, then the analysis, so it checks the Spark plan end to end.
New cases are written as a self-join on the previous calendar day, an
independent check of the window form the Spark plan uses.
"""

from __future__ import annotations

_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def _measure(col: str, blank: str) -> str:
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN {blank} "
        f"ELSE CAST(round(CAST(regexp_extract({col}, '^([+-]?[0-9]+(\\.[0-9])?)', 1) AS DECIMAL(38,1))) AS INTEGER) END"
    )


def _blank_or_num(col: str) -> str:
    return f"({col} IS NULL OR {col} = '' OR regexp_matches({col}, {_NUM}))"


def _key(expr: str) -> str:
    return f"lower(strip_accents({expr}))"


WAREHOUSE_CTES = f"""
WITH
airline AS (SELECT CAST(row_number() OVER () AS INTEGER) AS airline_id, code, description AS name FROM airline_codes),
airport AS (SELECT CAST(row_number() OVER () AS INTEGER) AS airport_id, code, description AS name FROM airport_codes),
state AS (SELECT CAST(row_number() OVER () AS INTEGER) AS state_id, code, description AS name FROM state_codes),
flight_parsed AS (
  SELECT *,
    CAST(CASE WHEN regexp_matches(fl_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y-%m-%d')
              WHEN regexp_matches(fl_date, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y/%m/%d') END AS DATE) AS d
  FROM flight_records
),
flight AS (
  SELECT f.d AS date,
    CAST(month(f.d) AS INTEGER) AS month,
    COALESCE(f.tail_num, '') AS tail_number,
    CASE WHEN f.cancelled IS NULL OR f.cancelled = '' THEN NULL ELSE {_measure('f.cancelled', 'NULL')} <> 0 END AS cancelled,
    {_measure('f.air_time', '0')} AS air_time,
    {_measure('f.distance', '0')} AS distance,
    a.airline_id, oa.airport_id AS origin_airport_id, os.state_id AS origin_state_id,
    da.airport_id AS destination_airport_id, ds.state_id AS destination_state_id
  FROM flight_parsed f
  JOIN airline a ON {_key('a.code')} = {_key('f.mkt_carrier')}
  JOIN airport oa ON {_key('oa.code')} = {_key('f.origin')}
  JOIN state os ON {_key('os.code')} = {_key('f.origin_state_abr')}
  JOIN airport da ON {_key('da.code')} = {_key('f.dest')}
  JOIN state ds ON {_key('ds.code')} = {_key('f.dest_state_abr')}
  WHERE f.d IS NOT NULL AND COALESCE(regexp_matches(f.mkt_carrier_fl_num, {_NUM}), false)
    AND {_blank_or_num('f.cancelled')} AND {_blank_or_num('f.air_time')} AND {_blank_or_num('f.distance')}
),
case_parsed AS (
  SELECT *,
    CAST(CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(date, '%Y-%m-%d') END AS DATE) AS d
  FROM county_reports
),
county AS (
  SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS county_id, name
  FROM (SELECT min(COALESCE(county, '')) AS name FROM county_reports GROUP BY {_key("COALESCE(county, '')")})
),
case_record AS (
  SELECT c.d AS date, {_measure('c.cases', '0')} AS cases, {_measure('c.deaths', '0')} AS deaths,
    s.state_id, co.county_id
  FROM case_parsed c
  JOIN state s ON {_key('s.name')} = {_key('c.state')}
  JOIN county co ON {_key('co.name')} = {_key("COALESCE(c.county, '')")}
  WHERE c.d IS NOT NULL AND {_blank_or_num('c.cases')} AND {_blank_or_num('c.deaths')}
),
state_day AS (
  SELECT date, state_id, CAST(sum(cases) AS BIGINT) AS total FROM case_record GROUP BY date, state_id
),
state_day_new AS (
  SELECT cur.date, cur.state_id, cur.total, cur.total - COALESCE(prev.total, 0) AS new_cases
  FROM state_day cur LEFT JOIN state_day prev
    ON prev.state_id = cur.state_id AND prev.date = cur.date - INTERVAL 1 DAY
),
departures AS (
  SELECT date, origin_state_id AS state_id, count(*) AS number_of_flights FROM flight GROUP BY date, origin_state_id
)
"""

CUMULATIVE_CASES_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT t.date, s.name, t.total AS cases
FROM state_day t JOIN state s USING (state_id)
ORDER BY t.date, t.state_id
"""

NEW_CASES_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT n.date, s.name, n.new_cases
FROM state_day_new n JOIN state s USING (state_id)
ORDER BY n.date, n.state_id
"""

FLIGHTS_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT d.date, s.name, d.number_of_flights
FROM departures d JOIN state s USING (state_id)
ORDER BY d.date, d.state_id
"""

FLIGHTS_VS_NEW_CASES_SQL = WAREHOUSE_CTES + """
SELECT d.date, s.name AS state, d.number_of_flights, COALESCE(n.new_cases, 0) AS number_of_new_cases
FROM departures d JOIN state s USING (state_id)
LEFT JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date
ORDER BY d.date, d.state_id
"""

AIRLINE_RANKING_SQL = WAREHOUSE_CTES + """
SELECT a.name, c.number_of_flights
FROM (SELECT airline_id, count(*) AS number_of_flights FROM flight GROUP BY airline_id) c
JOIN airline a USING (airline_id)
ORDER BY c.number_of_flights DESC, c.airline_id
"""

AIRPORT_RANKING_SQL = WAREHOUSE_CTES + """
SELECT a.code, a.name, c.n AS number_of_flights_departing
FROM (SELECT origin_airport_id AS airport_id, count(*) AS n FROM flight GROUP BY 1) c
JOIN airport a USING (airport_id)
ORDER BY c.n DESC, c.airport_id
"""

AVERAGE_AIRTIME_SQL = WAREHOUSE_CTES + """
SELECT CAST(round(avg(air_time), 4) AS DECIMAL(14,4)) AS average_airtime FROM flight
"""

FLIGHTS_PER_DAY_SQL = WAREHOUSE_CTES + """
SELECT date, count(*) AS flights_per_day FROM flight GROUP BY date ORDER BY 2 DESC, 1
"""

TOTAL_MILES_SQL = WAREHOUSE_CTES + """
SELECT CAST(sum(distance) AS BIGINT) AS total_miles FROM flight
"""

NEW_DEATHS_BY_STATE_SQL = WAREHOUSE_CTES + """
, deaths_day AS (SELECT date, state_id, CAST(sum(deaths) AS BIGINT) AS total FROM case_record GROUP BY 1, 2)
SELECT cur.date, s.name, cur.total - COALESCE(prev.total, 0) AS new_deaths
FROM deaths_day cur JOIN state s USING (state_id)
LEFT JOIN deaths_day prev ON prev.state_id = cur.state_id AND prev.date = cur.date - INTERVAL 1 DAY
ORDER BY cur.date, cur.state_id
"""

ARRIVALS_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT f.date, s.name, count(*) AS number_of_flights
FROM flight f JOIN state s ON s.state_id = f.destination_state_id
GROUP BY f.date, f.destination_state_id, s.name
ORDER BY f.date, f.destination_state_id
"""

ARRIVALS_VS_NEW_CASES_SQL = WAREHOUSE_CTES + """
, arrivals AS (SELECT date, destination_state_id AS state_id, count(*) AS number_of_flights FROM flight GROUP BY 1, 2)
SELECT a.date, s.name AS state, a.number_of_flights, COALESCE(n.new_cases, 0) AS number_of_new_cases
FROM arrivals a JOIN state s USING (state_id)
LEFT JOIN state_day_new n ON n.state_id = a.state_id AND n.date = a.date
ORDER BY a.date, a.state_id
"""

CASE_ONLY_STATE_DAYS_SQL = WAREHOUSE_CTES + """
SELECT n.date, s.name, n.new_cases
FROM state_day_new n JOIN state s USING (state_id)
WHERE NOT EXISTS (SELECT 1 FROM departures d WHERE d.date = n.date AND d.state_id = n.state_id)
ORDER BY n.date, n.state_id
"""

STATE_DAY_ACTIVITY_SQL = WAREHOUSE_CTES + """
SELECT COALESCE(d.date, n.date) AS date, s.name AS state,
       COALESCE(d.number_of_flights, 0) AS number_of_flights, n.new_cases AS number_of_new_cases
FROM departures d FULL OUTER JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date
JOIN state s ON s.state_id = COALESCE(d.state_id, n.state_id)
ORDER BY 1, s.state_id
"""

NEGATIVE_NEW_CASES_SQL = WAREHOUSE_CTES + """
SELECT cur.date, s.name, cur.total, prev.total AS previous_total, cur.total - prev.total AS new_cases
FROM state_day cur JOIN state_day prev ON prev.state_id = cur.state_id AND prev.date = cur.date - INTERVAL 1 DAY
JOIN state s ON s.state_id = cur.state_id
WHERE cur.total < prev.total
ORDER BY cur.date, cur.state_id
"""

FLIGHTS_BY_STATE_MONTH_SQL = WAREHOUSE_CTES + """
SELECT f.month, s.name, count(*) AS number_of_flights
FROM flight f JOIN state s ON s.state_id = f.origin_state_id
GROUP BY f.month, f.origin_state_id, s.name
ORDER BY f.month, f.origin_state_id
"""

TOTAL_MILES_BY_AIRLINE_SQL = WAREHOUSE_CTES + """
SELECT a.name, c.total_miles
FROM (SELECT airline_id, CAST(sum(distance) AS BIGINT) AS total_miles FROM flight GROUP BY 1) c
JOIN airline a USING (airline_id)
ORDER BY c.total_miles DESC, c.airline_id
"""

FLIGHTS_PER_DAY_BY_AIRLINE_SQL = WAREHOUSE_CTES + """
SELECT f.date, a.name, count(*) AS number_of_flights
FROM flight f JOIN airline a USING (airline_id)
GROUP BY f.date, f.airline_id, a.name
ORDER BY f.date, f.airline_id
"""

ROUTE_RANKING_SQL = WAREHOUSE_CTES + """
SELECT o.code AS origin, d.code AS dest, r.number_of_flights, r.total_miles
FROM (SELECT origin_airport_id, destination_airport_id, count(*) AS number_of_flights,
             CAST(sum(distance) AS BIGINT) AS total_miles
      FROM flight GROUP BY 1, 2) r
JOIN airport o ON o.airport_id = r.origin_airport_id
JOIN airport d ON d.airport_id = r.destination_airport_id
ORDER BY r.number_of_flights DESC, r.origin_airport_id, r.destination_airport_id
"""

AIRPORT_DAILY_DEPARTURES_SQL = WAREHOUSE_CTES + """
SELECT a.code, c.date, c.n AS number_of_flights_departing
FROM (SELECT origin_airport_id AS airport_id, date, count(*) AS n FROM flight GROUP BY 1, 2) c
JOIN airport a USING (airport_id)
ORDER BY c.date, c.n DESC, c.airport_id
"""

BUSIEST_DAY_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT s.name, d.date, d.number_of_flights
FROM departures d JOIN state s USING (state_id)
WHERE d.number_of_flights = (SELECT max(number_of_flights) FROM departures m WHERE m.state_id = d.state_id)
ORDER BY d.state_id, d.date
"""

AIRCRAFT_UTILIZATION_SQL = WAREHOUSE_CTES + """
SELECT tail_number, count(*) AS flights, count(DISTINCT date) AS days,
       CAST(sum(distance) AS BIGINT) AS total_miles, count(DISTINCT airline_id) AS airlines,
       count(*) FILTER (WHERE cancelled) AS cancelled
FROM flight WHERE tail_number <> ''
GROUP BY tail_number ORDER BY tail_number
"""

CANCELLATION_RATE_BY_AIRLINE_SQL = WAREHOUSE_CTES + """
SELECT a.name, c.flights, c.cancelled, c.unknown,
       CASE WHEN c.flights - c.unknown > 0 THEN c.cancelled / (c.flights - c.unknown) END AS cancellation_rate
FROM (SELECT airline_id, count(*) AS flights, count(*) FILTER (WHERE cancelled) AS cancelled,
             count(*) FILTER (WHERE cancelled IS NULL) AS unknown FROM flight GROUP BY 1) c
JOIN airline a USING (airline_id)
ORDER BY c.airline_id
"""

AVERAGE_AIRTIME_BY_AIRLINE_SQL = WAREHOUSE_CTES + """
SELECT a.name, c.flights, c.average_airtime
FROM (SELECT airline_id, count(*) AS flights, CAST(round(avg(air_time), 4) AS DECIMAL(14,4)) AS average_airtime
      FROM flight GROUP BY 1) c
JOIN airline a USING (airline_id)
ORDER BY c.airline_id
"""

AIRLINE_RANKING_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT c.month, a.name, c.number_of_flights,
       CAST(rank() OVER (PARTITION BY c.month ORDER BY c.number_of_flights DESC) AS INTEGER) AS rank
FROM (SELECT month, airline_id, count(*) AS number_of_flights FROM flight GROUP BY 1, 2) c
JOIN airline a USING (airline_id)
ORDER BY c.month, rank, c.airline_id
"""

TOP_AIRPORTS_SQL = WAREHOUSE_CTES + """
SELECT rank, code, name, number_of_flights_departing FROM (
  SELECT CAST(rank() OVER (ORDER BY c.n DESC) AS INTEGER) AS rank, a.code, a.name, c.n AS number_of_flights_departing,
         c.airport_id
  FROM (SELECT origin_airport_id AS airport_id, count(*) AS n FROM flight GROUP BY 1) c
  JOIN airport a USING (airport_id)
) WHERE rank <= 10
ORDER BY rank, airport_id
"""

CASE_SERIES_GAPS_SQL = WAREHOUSE_CTES + """
, ordered AS (
  SELECT state_id, date, total, lag(date) OVER (PARTITION BY state_id ORDER BY date) AS prev_date FROM state_day
)
SELECT s.name AS state, CAST(o.prev_date + INTERVAL 1 DAY AS DATE) AS gap_start,
       CAST(o.date - INTERVAL 1 DAY AS DATE) AS gap_end, CAST(date_diff('day', o.prev_date, o.date) - 1 AS INTEGER) AS days,
       o.total AS total_after
FROM ordered o JOIN state s USING (state_id)
WHERE date_diff('day', o.prev_date, o.date) > 1
ORDER BY o.state_id, gap_start
"""

NEW_CASES_BY_COUNTY_SQL = WAREHOUSE_CTES + """
, series AS (SELECT date, state_id, county_id, CAST(sum(cases) AS BIGINT) AS total FROM case_record GROUP BY 1, 2, 3)
SELECT cur.date, s.name AS state, co.name AS county, cur.total - COALESCE(prev.total, 0) AS new_cases
FROM series cur
LEFT JOIN series prev ON prev.state_id = cur.state_id AND prev.county_id = cur.county_id
  AND prev.date = cur.date - INTERVAL 1 DAY
JOIN state s ON s.state_id = cur.state_id
JOIN county co ON co.county_id = cur.county_id
ORDER BY cur.date, cur.state_id, cur.county_id
"""

EQUIVALENT_SQL = {
    "cumulative_cases_by_state": CUMULATIVE_CASES_BY_STATE_SQL,
    "new_cases_by_state": NEW_CASES_BY_STATE_SQL,
    "flights_by_state": FLIGHTS_BY_STATE_SQL,
    "flights_vs_new_cases": FLIGHTS_VS_NEW_CASES_SQL,
    "airline_ranking": AIRLINE_RANKING_SQL,
    "airport_ranking": AIRPORT_RANKING_SQL,
    "average_airtime": AVERAGE_AIRTIME_SQL,
    "flights_per_day": FLIGHTS_PER_DAY_SQL,
    "total_miles": TOTAL_MILES_SQL,
    "new_deaths_by_state": NEW_DEATHS_BY_STATE_SQL,
    "arrivals_by_state": ARRIVALS_BY_STATE_SQL,
    "arrivals_vs_new_cases": ARRIVALS_VS_NEW_CASES_SQL,
    "case_only_state_days": CASE_ONLY_STATE_DAYS_SQL,
    "state_day_activity": STATE_DAY_ACTIVITY_SQL,
    "negative_new_cases": NEGATIVE_NEW_CASES_SQL,
    "flights_by_state_month": FLIGHTS_BY_STATE_MONTH_SQL,
    "total_miles_by_airline": TOTAL_MILES_BY_AIRLINE_SQL,
    "flights_per_day_by_airline": FLIGHTS_PER_DAY_BY_AIRLINE_SQL,
    "route_ranking": ROUTE_RANKING_SQL,
    "airport_daily_departures": AIRPORT_DAILY_DEPARTURES_SQL,
    "busiest_day_by_state": BUSIEST_DAY_BY_STATE_SQL,
    "aircraft_utilization": AIRCRAFT_UTILIZATION_SQL,
    "cancellation_rate_by_airline": CANCELLATION_RATE_BY_AIRLINE_SQL,
    "average_airtime_by_airline": AVERAGE_AIRTIME_BY_AIRLINE_SQL,
    "airline_ranking_by_month": AIRLINE_RANKING_BY_MONTH_SQL,
    "top_airports": TOP_AIRPORTS_SQL,
    "case_series_gaps": CASE_SERIES_GAPS_SQL,
    "new_cases_by_county": NEW_CASES_BY_COUNTY_SQL,
}


_VALID_FLIGHT = f"""
  (CASE WHEN regexp_matches(fl_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y-%m-%d')
        WHEN regexp_matches(fl_date, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y/%m/%d') END) IS NOT NULL
  AND COALESCE(regexp_matches(mkt_carrier_fl_num, {_NUM}), false)
  AND {_blank_or_num('cancelled')} AND {_blank_or_num('air_time')} AND {_blank_or_num('distance')}
"""

LATE_FLIGHT_ROWS_SQL = f"""
WITH dated AS (
  SELECT file_name,
    CAST(CASE WHEN regexp_matches(fl_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y-%m-%d')
              WHEN regexp_matches(fl_date, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y/%m/%d') END AS DATE) AS d
  FROM flight_records
)
SELECT file_name, CAST(month(d) AS INTEGER) AS flight_month, count(*) AS rows,
       CAST(CAST(regexp_extract(file_name, 'FLIGHTS_([0-9]{{2}})\\.csv$', 1) AS INTEGER) - month(d) AS INTEGER) AS months_late
FROM dated
WHERE d IS NOT NULL AND regexp_extract(file_name, 'FLIGHTS_([0-9]{{2}})\\.csv$', 1) <> lpad(CAST(month(d) AS VARCHAR), 2, '0')
GROUP BY file_name, month(d)
ORDER BY file_name, flight_month
"""

QUARANTINE_FLIGHT_ROWS_SQL = f"""
SELECT *, CASE
    WHEN (CASE WHEN regexp_matches(fl_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y-%m-%d')
               WHEN regexp_matches(fl_date, '^[0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}}$') THEN try_strptime(fl_date, '%Y/%m/%d') END) IS NULL THEN 'fl_date'
    WHEN NOT COALESCE(regexp_matches(mkt_carrier_fl_num, {_NUM}), false) THEN 'mkt_carrier_fl_num'
    WHEN NOT {_blank_or_num('cancelled')} THEN 'cancelled'
    WHEN NOT {_blank_or_num('air_time')} THEN 'air_time'
    WHEN NOT {_blank_or_num('distance')} THEN 'distance' END AS reason
FROM flight_records
WHERE NOT ({_VALID_FLIGHT})
"""

QUARANTINE_CASE_ROWS_SQL = f"""
SELECT *, CASE
    WHEN (CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(date, '%Y-%m-%d') END) IS NULL THEN 'date'
    WHEN NOT {_blank_or_num('cases')} THEN 'cases'
    WHEN NOT {_blank_or_num('deaths')} THEN 'deaths' END AS reason
FROM county_reports
WHERE (CASE WHEN regexp_matches(date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_strptime(date, '%Y-%m-%d') END) IS NULL
   OR NOT {_blank_or_num('cases')} OR NOT {_blank_or_num('deaths')}
"""

REPEATED_FLIGHT_ROWS_SQL = """
SELECT fl_date, mkt_carrier, mkt_carrier_fl_num, tail_num, origin, origin_city_name, origin_state_abr,
       dest, dest_city_name, dest_state_abr, cancelled, dup, air_time, distance,
       count(*) AS copies, list_sort(list(DISTINCT file_name)) AS files
FROM flight_records
GROUP BY ALL
HAVING count(*) > 1
"""

LOAD_COUNTY_DIM_SQL = WAREHOUSE_CTES + """
SELECT county_id, name FROM county ORDER BY county_id
"""

COUNTY_NAME_COLLISIONS_SQL = WAREHOUSE_CTES + """
SELECT co.name, count(DISTINCT r.state_id) AS states, list_sort(list(DISTINCT s.name)) AS state_names
FROM case_record r JOIN county co USING (county_id) JOIN state s USING (state_id)
GROUP BY co.name
HAVING count(DISTINCT r.state_id) > 1
ORDER BY co.name
"""

ROUTE_DISTANCE_CONFLICTS_SQL = WAREHOUSE_CTES + """
SELECT o.code AS origin, d.code AS dest, r.distances, r.flights
FROM (SELECT origin_airport_id, destination_airport_id, list_sort(list(DISTINCT distance)) AS distances,
             count(*) AS flights, count(DISTINCT distance) AS k
      FROM flight GROUP BY 1, 2) r
JOIN airport o ON o.airport_id = r.origin_airport_id
JOIN airport d ON d.airport_id = r.destination_airport_id
WHERE r.k > 1
ORDER BY origin, dest
"""

AIRPORT_STATE_MISMATCHES_SQL = WAREHOUSE_CTES + """
, written AS (
  SELECT airport_id, code,
    CASE WHEN strpos(name, ':') > 0 AND strpos(split_part(name, ':', 1), ', ') > 0
         THEN regexp_extract(split_part(name, ':', 1), '.*, (.*)$', 1) END AS airport_state
  FROM airport
)
SELECT w.code AS airport, w.airport_state, s.code AS flight_state, count(*) AS flights
FROM flight f JOIN written w ON w.airport_id = f.origin_airport_id
JOIN state s ON s.state_id = f.origin_state_id
WHERE w.airport_state IS NOT NULL AND w.airport_state <> s.code
GROUP BY 1, 2, 3
ORDER BY 1, 3
"""

UNUSED_LOOKUP_ROWS_SQL = WAREHOUSE_CTES + """
SELECT 'airline' AS dim, airline_id AS id, code, name FROM airline
 WHERE airline_id NOT IN (SELECT airline_id FROM flight)
UNION ALL
SELECT 'airport', airport_id, code, name FROM airport
 WHERE airport_id NOT IN (SELECT origin_airport_id FROM flight UNION SELECT destination_airport_id FROM flight)
UNION ALL
SELECT 'state', state_id, code, name FROM state
 WHERE state_id NOT IN (SELECT origin_state_id FROM flight UNION SELECT destination_state_id FROM flight
                        UNION SELECT state_id FROM case_record)
ORDER BY dim, id
"""

FLIGHTS_CASES_CORRELATION_BY_STATE_SQL = WAREHOUSE_CTES + """
, rows AS (
  SELECT d.state_id, CAST(d.number_of_flights AS DOUBLE) AS x, CAST(COALESCE(n.new_cases, 0) AS DOUBLE) AS y
  FROM departures d LEFT JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date
)
SELECT s.name AS state, count(*) AS days,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM rows JOIN state s USING (state_id)
GROUP BY rows.state_id, s.name
ORDER BY rows.state_id
"""

STANDIN_FLIGHTS_BY_STATE_SQL = """
WITH items AS (
  SELECT CAST(l.l_shipdate AS DATE) AS date, n.n_nationkey, n.n_name
  FROM lineitem l
  JOIN supplier so ON so.s_suppkey = l.l_suppkey
  JOIN nation n ON n.n_nationkey = so.s_nationkey
  WHERE l.l_shipdate IS NOT NULL
    AND EXISTS (SELECT 1 FROM supplier sd JOIN nation nd ON nd.n_nationkey = sd.s_nationkey
                WHERE sd.s_suppkey = l.l_partkey % 10)
    AND EXISTS (SELECT 1 FROM region r WHERE r.r_regionkey = l.l_partkey % 5)
)
SELECT date, n_name AS name, count(*) AS number_of_flights
FROM items GROUP BY date, n_nationkey, n_name ORDER BY date, n_nationkey
"""

STANDIN_FLIGHTS_VS_NEW_CASES_SQL = """
WITH items AS (
  SELECT CAST(l.l_shipdate AS DATE) AS date, n.n_nationkey, n.n_name
  FROM lineitem l
  JOIN supplier so ON so.s_suppkey = l.l_suppkey
  JOIN nation n ON n.n_nationkey = so.s_nationkey
  WHERE l.l_shipdate IS NOT NULL
    AND EXISTS (SELECT 1 FROM supplier sd JOIN nation nd ON nd.n_nationkey = sd.s_nationkey
                WHERE sd.s_suppkey = l.l_partkey % 10)
    AND EXISTS (SELECT 1 FROM region r WHERE r.r_regionkey = l.l_partkey % 5)
),
flights AS (SELECT date, n_nationkey, n_name, count(*) AS number_of_flights FROM items GROUP BY ALL),
ords AS (
  SELECT CAST(o.o_orderdate AS DATE) AS date, c.c_nationkey AS nk, c.c_mktsegment AS seg
  FROM orders o JOIN customer c ON c.c_custkey = o.o_custkey
  WHERE o.o_orderdate IS NOT NULL AND c.c_nationkey IN (SELECT n_nationkey FROM nation)
),
recs AS (
  SELECT DISTINCT a.date, a.nk, a.seg,
         (SELECT count(*) FROM ords b WHERE b.nk = a.nk AND b.seg IS NOT DISTINCT FROM a.seg AND b.date <= a.date) AS cases
  FROM ords a
),
tot AS (SELECT date, nk, sum(cases) AS total FROM recs GROUP BY date, nk),
new AS (
  SELECT cur.date, cur.nk, cur.total - COALESCE(prev.total, 0) AS new_cases
  FROM tot cur LEFT JOIN tot prev ON prev.nk = cur.nk AND prev.date = cur.date - INTERVAL 1 DAY
)
SELECT f.date, f.n_name AS state, f.number_of_flights, CAST(COALESCE(n.new_cases, 0) AS BIGINT) AS number_of_new_cases
FROM flights f LEFT JOIN new n ON n.nk = f.n_nationkey AND n.date = f.date
ORDER BY f.date, f.n_nationkey
"""

# The trailing week as a self-join over the seven calendar days, an
# independent check of the range window the Spark plan uses.
TRAILING_WEEK_FLIGHTS_VS_NEW_CASES_SQL = WAREHOUSE_CTES + """
, state_days AS (
  SELECT COALESCE(d.date, n.date) AS date, COALESCE(d.state_id, n.state_id) AS state_id,
         d.number_of_flights AS flights, COALESCE(n.new_cases, 0) AS new_cases
  FROM departures d FULL OUTER JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date
)
SELECT cur.date, s.name AS state,
       CAST(sum(COALESCE(w.flights, 0)) AS BIGINT) AS number_of_flights_7d,
       CAST(sum(w.new_cases) AS BIGINT) AS number_of_new_cases_7d
FROM state_days cur
JOIN state_days w ON w.state_id = cur.state_id
  AND w.date BETWEEN cur.date - INTERVAL 6 DAY AND cur.date
JOIN state s ON s.state_id = cur.state_id
WHERE cur.flights IS NOT NULL
GROUP BY cur.date, cur.state_id, s.name
ORDER BY cur.date, cur.state_id
"""

NEW_CASES_PER_DEPARTURE_BY_STATE_SQL = WAREHOUSE_CTES + """
, per AS (
  SELECT d.state_id, CAST(sum(d.number_of_flights) AS BIGINT) AS departures,
         CAST(sum(COALESCE(n.new_cases, 0)) AS BIGINT) AS new_cases
  FROM departures d LEFT JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date
  GROUP BY d.state_id
)
SELECT s.name AS state, per.departures, per.new_cases,
       CAST(per.new_cases AS DOUBLE) / CAST(per.departures AS DOUBLE) AS new_cases_per_departure
FROM per JOIN state s USING (state_id)
ORDER BY per.state_id
"""

FLIGHTS_VS_LATER_NEW_CASES_SQL = WAREHOUSE_CTES + """
SELECT d.date, s.name AS state, d.number_of_flights, COALESCE(n.new_cases, 0) AS number_of_new_cases_later
FROM departures d JOIN state s USING (state_id)
LEFT JOIN state_day_new n ON n.state_id = d.state_id AND n.date = d.date + INTERVAL 14 DAY
ORDER BY d.date, d.state_id
"""

EQUIVALENT_SQL.update(
    {
        "trailing_week_flights_vs_new_cases": TRAILING_WEEK_FLIGHTS_VS_NEW_CASES_SQL,
        "flights_vs_later_new_cases": FLIGHTS_VS_LATER_NEW_CASES_SQL,
        "new_cases_per_departure_by_state": NEW_CASES_PER_DEPARTURE_BY_STATE_SQL,
        "late_flight_rows": LATE_FLIGHT_ROWS_SQL,
        "quarantine_flight_rows": QUARANTINE_FLIGHT_ROWS_SQL,
        "quarantine_case_rows": QUARANTINE_CASE_ROWS_SQL,
        "repeated_flight_rows": REPEATED_FLIGHT_ROWS_SQL,
        "load_county_dim": LOAD_COUNTY_DIM_SQL,
        "county_name_collisions": COUNTY_NAME_COLLISIONS_SQL,
        "route_distance_conflicts": ROUTE_DISTANCE_CONFLICTS_SQL,
        "airport_state_mismatches": AIRPORT_STATE_MISMATCHES_SQL,
        "unused_lookup_rows": UNUSED_LOOKUP_ROWS_SQL,
        "flights_cases_correlation_by_state": FLIGHTS_CASES_CORRELATION_BY_STATE_SQL,
    }
)

# The stand-in reports read the shared order tables rather than the raw flight tables.
STANDIN_SQL = {
    "standin_flights_by_state": STANDIN_FLIGHTS_BY_STATE_SQL,
    "standin_flights_vs_new_cases": STANDIN_FLIGHTS_VS_NEW_CASES_SQL,
}
