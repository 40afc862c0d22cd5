"""Reference SQL (DuckDB dialect) stating what the core jobs return.

Each constant is a complete query over the input tables registered as views
under their table names. The statements are written straight from the
definitions, with plain windows and ``row_number`` instead of the bucketed
operators, and serve as an independent check of the Spark jobs. Sums are cast
to BIGINT and ties are broken exactly as the jobs document.
"""

import re

STAGED_CTES = """
stage_train AS (
    SELECT * FROM (
        SELECT run_number, route, stop_id, station_id, station_name, stop_desc, dest_name, direction,
               predicted_arrival, prediction_made_at, collected_at, is_delayed, is_scheduled, is_fault,
               heading,
               date_diff('minute', date_trunc('minute', prediction_made_at),
                         date_trunc('minute', predicted_arrival))::BIGINT AS minutes_away,
               date_trunc('hour', predicted_arrival)::TIMESTAMP AS prediction_hour,
               dayofweek(predicted_arrival)::BIGINT AS day_of_week,
               hour(predicted_arrival)::BIGINT AS hour_of_day,
               dayname(predicted_arrival) AS day_name
        FROM raw_train_arrivals) s
    WHERE is_scheduled = false AND is_fault = false
      AND minutes_away BETWEEN 0 AND 90
      AND NOT (route = 'P' AND hour_of_day = 0)
),
stage_bus AS (
    SELECT * FROM (
        SELECT vehicle_id, route, route_direction, stop_id, stop_name, destination, predicted_arrival,
               prediction_made_at, collected_at, is_delayed, prediction_type,
               date_diff('minute', date_trunc('minute', prediction_made_at),
                         date_trunc('minute', predicted_arrival))::BIGINT AS minutes_away,
               date_trunc('hour', prediction_made_at)::TIMESTAMP AS prediction_hour,
               dayofweek(prediction_made_at)::BIGINT AS day_of_week,
               hour(prediction_made_at)::BIGINT AS hour_of_day,
               dayname(prediction_made_at) AS day_name
        FROM raw_bus_predictions) s
    WHERE prediction_type = 'A' AND minutes_away BETWEEN 0 AND 90
)"""

HISTORY_CTES = STAGED_CTES + """,
combined AS (
    SELECT 'train' AS mode, run_number, NULL::VARCHAR AS vehicle_id, route, station_name AS stop_name,
           stop_id, dest_name AS destination, predicted_arrival, prediction_made_at, collected_at,
           is_delayed, hour_of_day, day_of_week, day_name, minutes_away, run_number AS vehicle
    FROM stage_train
    UNION ALL
    SELECT 'bus', NULL::VARCHAR, vehicle_id, route, stop_name, stop_id, route_direction,
           predicted_arrival, prediction_made_at, collected_at, is_delayed, hour_of_day, day_of_week,
           day_name, minutes_away, vehicle_id
    FROM stage_bus
),
numbered AS (
    -- A visit opens with an arrival that has no other one in the hour before it; visits count the openings so far.
    SELECT *, count(DISTINCT opening) OVER (
                PARTITION BY mode, vehicle, stop_id ORDER BY predicted_arrival)::BIGINT AS visit_number
    FROM (SELECT *, CASE WHEN predicted_arrival = min(predicted_arrival) OVER (
                    PARTITION BY mode, vehicle, stop_id ORDER BY predicted_arrival
                    RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
                 THEN predicted_arrival END AS opening
          FROM combined) o
),
arrival_history AS (
    SELECT mode, run_number, vehicle_id, route, stop_name, stop_id, destination, predicted_arrival,
           prediction_made_at, collected_at, is_delayed, hour_of_day, day_of_week, day_name, minutes_away
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mode, vehicle, stop_id, visit_number
            ORDER BY collected_at DESC NULLS LAST, predicted_arrival DESC NULLS LAST,
                     prediction_made_at DESC NULLS LAST, mode DESC NULLS LAST,
                     run_number DESC NULLS LAST, vehicle_id DESC NULLS LAST, route DESC NULLS LAST,
                     stop_name DESC NULLS LAST, stop_id DESC NULLS LAST,
                     destination DESC NULLS LAST, is_delayed DESC NULLS LAST,
                     hour_of_day DESC NULLS LAST, day_of_week DESC NULLS LAST,
                     day_name DESC NULLS LAST, minutes_away DESC NULLS LAST) AS rn
        FROM numbered) x
    WHERE rn = 1
),
gaps AS (
    SELECT *, date_diff('minute', date_trunc('minute', prev_predicted_arrival),
                        date_trunc('minute', predicted_arrival))::BIGINT AS gap_minutes
    FROM (
        SELECT *, lag(predicted_arrival) OVER (
                    PARTITION BY mode, route, stop_id, destination
                    ORDER BY predicted_arrival, collected_at NULLS LAST, run_number NULLS LAST,
                             vehicle_id NULLS LAST) AS prev_predicted_arrival
        FROM arrival_history) g
),
headways AS (
    SELECT mode, route, stop_id, stop_name, destination, predicted_arrival, collected_at,
           collected_at::DATE AS collected_date, hour_of_day, day_of_week, day_name,
           gap_minutes AS headway_minutes
    FROM gaps
    WHERE gap_minutes BETWEEN 1 AND 120
),
headway_stats AS (
    SELECT mode, route, stop_id, stop_name, destination, hour_of_day, day_of_week, day_name,
           collected_date, count(*)::BIGINT AS observation_count,
           ((20 * sum(headway_minutes) + count(*)) // (2 * count(*)))::BIGINT / 10.0 AS avg_headway_minutes,
           round(quantile_cont(headway_minutes, 0.9) * 10) / 10.0 AS p90_headway_minutes,
           max(headway_minutes)::BIGINT AS max_headway_minutes
    FROM headways
    GROUP BY ALL
)"""

OBSERVATION_CTES = STAGED_CTES + """,
train_observations AS (
    SELECT run_number, stop_id, arrival_date, route, is_delayed, hour_of_day, day_of_week, day_name,
           collected_at
    FROM (
        SELECT *, predicted_arrival::DATE AS arrival_date, row_number() OVER (
            PARTITION BY run_number, stop_id, predicted_arrival::DATE
            ORDER BY collected_at DESC NULLS LAST, predicted_arrival DESC NULLS LAST,
                     prediction_made_at DESC NULLS LAST, route DESC NULLS LAST,
                     is_delayed DESC NULLS LAST, hour_of_day DESC NULLS LAST,
                     day_of_week DESC NULLS LAST, day_name DESC NULLS LAST) AS rn
        FROM stage_train) x
    WHERE rn = 1
),
bus_observations AS (
    SELECT vehicle_id, stop_id, predicted_arrival, route, is_delayed, hour_of_day, day_of_week,
           day_name, collected_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY vehicle_id, stop_id, predicted_arrival
            ORDER BY collected_at DESC NULLS LAST, prediction_made_at DESC NULLS LAST,
                     route DESC NULLS LAST, is_delayed DESC NULLS LAST, hour_of_day DESC NULLS LAST,
                     day_of_week DESC NULLS LAST, day_name DESC NULLS LAST) AS rn
        FROM stage_bus) x
    WHERE rn = 1
),
observations AS (
    SELECT 'train' AS mode, run_number AS vehicle, stop_id, arrival_date AS service_date, route,
           is_delayed, hour_of_day, day_of_week, day_name, collected_at
    FROM train_observations
    UNION ALL
    SELECT 'bus', vehicle_id, stop_id, predicted_arrival::DATE, route, is_delayed, hour_of_day,
           day_of_week, day_name, collected_at
    FROM bus_observations
)"""


def _pct(part: str, total: str) -> str:
    """Exact one-decimal percentage, halves away from zero (integers, part >= 0)."""
    return f"(((2000 * ({part}) + ({total})) // (2 * ({total})))::BIGINT / 10.0)"


STAGE_TRAIN_SQL = "WITH " + STAGED_CTES + "\nSELECT * FROM stage_train"
STAGE_BUS_SQL = "WITH " + STAGED_CTES + "\nSELECT * FROM stage_bus"

VISIT_NUMBERS_SQL = "WITH " + HISTORY_CTES + """
SELECT mode, vehicle, stop_id, predicted_arrival, collected_at, visit_number FROM numbered"""

ARRIVAL_HISTORY_SQL = "WITH " + HISTORY_CTES + "\nSELECT * FROM arrival_history"

ARRIVAL_GAPS_SQL = "WITH " + HISTORY_CTES + """
SELECT mode, route, stop_id, destination, predicted_arrival, collected_at, prev_predicted_arrival,
       gap_minutes
FROM gaps"""

HEADWAYS_SQL = "WITH " + HISTORY_CTES + "\nSELECT * FROM headways"

HEADWAY_STATS_SQL = "WITH " + HISTORY_CTES + "\nSELECT * FROM headway_stats"

SERVICE_GAPS_SQL = "WITH " + HISTORY_CTES + """
SELECT mode, route, stop_id, destination, prev_predicted_arrival AS gap_start,
       predicted_arrival AS gap_end, gap_minutes
FROM gaps WHERE gap_minutes > 120"""

TRAIN_OBSERVATIONS_SQL = "WITH " + OBSERVATION_CTES + "\nSELECT * FROM train_observations"
BUS_OBSERVATIONS_SQL = "WITH " + OBSERVATION_CTES + "\nSELECT * FROM bus_observations"

ON_TIME_BY_ROUTE_HOUR_SQL = "WITH " + OBSERVATION_CTES + f"""
SELECT mode, route, hour_of_day, day_of_week, day_name, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE NOT is_delayed)::BIGINT AS on_time_count,
       {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time,
       {_pct("count(*) FILTER (WHERE is_delayed)", "count(*)")} AS pct_delayed,
       max(collected_at) AS max_collected_at
FROM observations
GROUP BY mode, route, hour_of_day, day_of_week, day_name"""

ROUTE_ON_TIME_SUMMARY_SQL = "WITH " + OBSERVATION_CTES + f"""
SELECT mode, route, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE NOT is_delayed)::BIGINT AS on_time_count,
       count(*) FILTER (WHERE is_delayed)::BIGINT AS delayed_count,
       count(*) FILTER (WHERE is_delayed IS NULL)::BIGINT AS unknown_count,
       {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time,
       {_pct("count(*) FILTER (WHERE is_delayed)", "count(*)")} AS pct_delayed
FROM observations GROUP BY mode, route"""

ON_TIME_DAILY_TREND_SQL = "WITH " + OBSERVATION_CTES + f"""
SELECT mode, route, service_date, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE NOT is_delayed)::BIGINT AS on_time_count,
       {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time
FROM observations GROUP BY mode, route, service_date"""

DELAY_RATE_BY_STOP_SQL = "WITH " + OBSERVATION_CTES + f"""
SELECT mode, route, stop_id, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE is_delayed)::BIGINT AS delayed_count,
       {_pct("count(*) FILTER (WHERE is_delayed)", "count(*)")} AS pct_delayed
FROM observations GROUP BY mode, route, stop_id"""

_HW = "WITH " + HISTORY_CTES

BUS_BUNCHING_SQL = _HW + f"""
SELECT mode, route, stop_id, destination, hour_of_day, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE headway_minutes <= 2)::BIGINT AS bunched_count,
       {_pct("count(*) FILTER (WHERE headway_minutes <= 2)", "count(*)")} AS pct_bunched
FROM headways GROUP BY mode, route, stop_id, destination, hour_of_day"""

HEADWAY_REGULARITY_SQL = _HW + """
SELECT * FROM (
    SELECT mode, route, stop_id, destination, hour_of_day, day_of_week,
           count(*)::BIGINT AS observation_count, avg(headway_minutes) AS mean_headway_minutes,
           stddev_pop(headway_minutes) AS stddev_headway_minutes,
           stddev_pop(headway_minutes) / avg(headway_minutes) AS cv
    FROM headways GROUP BY mode, route, stop_id, destination, hour_of_day, day_of_week) g
WHERE observation_count >= 2"""

EXPECTED_WAIT_SQL = _HW + """
SELECT mode, route, stop_id, destination, hour_of_day, count(*)::BIGINT AS observation_count,
       sum(headway_minutes * headway_minutes) / (2.0 * sum(headway_minutes)) AS expected_wait_minutes,
       avg(headway_minutes) / 2.0 AS half_headway_minutes,
       sum(headway_minutes * headway_minutes) / (2.0 * sum(headway_minutes))
         - avg(headway_minutes) / 2.0 AS excess_wait_minutes
FROM headways GROUP BY mode, route, stop_id, destination, hour_of_day"""

HEADWAY_PERCENTILES_SQL = _HW + """
SELECT mode, route, stop_id, destination, hour_of_day, day_of_week,
       count(*)::BIGINT AS observation_count,
       quantile_cont(headway_minutes, 0.5) AS p50_headway_minutes,
       quantile_cont(headway_minutes, 0.9) AS p90_headway_minutes,
       quantile_cont(headway_minutes, 0.95) AS p95_headway_minutes
FROM headways GROUP BY mode, route, stop_id, destination, hour_of_day, day_of_week"""

ROUTE_HEADWAY_ROLLUP_SQL = _HW + """
SELECT mode, route, hour_of_day, day_of_week, count(*)::BIGINT AS observation_count,
       avg(headway_minutes) AS avg_headway_minutes,
       quantile_cont(headway_minutes, 0.9) AS p90_headway_minutes,
       max(headway_minutes)::BIGINT AS max_headway_minutes
FROM headways GROUP BY mode, route, hour_of_day, day_of_week"""

WORST_WAITS_TOP10_SQL = _HW + """,
cand AS (
    SELECT mode, route, stop_id, destination, hour_of_day, count(*)::BIGINT AS observation_count,
           avg(headway_minutes) AS avg_headway_minutes,
           quantile_cont(headway_minutes, 0.9) AS p90_headway_minutes
    FROM headways
    WHERE route IS NOT NULL AND stop_id IS NOT NULL AND destination IS NOT NULL
    GROUP BY mode, route, stop_id, destination, hour_of_day
    HAVING count(*) >= 20
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY mode ORDER BY p90_headway_minutes DESC,
                                 avg_headway_minutes DESC, route, stop_id, destination,
                                 hour_of_day)::BIGINT AS rank
    FROM cand
)
SELECT mode, rank, route, stop_id, destination, hour_of_day, observation_count, avg_headway_minutes,
       p90_headway_minutes
FROM ranked WHERE rank <= 10"""

DAILY_VISIT_COUNTS_SQL = _HW + """
SELECT mode, route, stop_id, destination, predicted_arrival::DATE AS visit_date,
       count(*)::BIGINT AS visits,
       count(DISTINCT CASE WHEN mode = 'train' THEN run_number ELSE vehicle_id END)::BIGINT AS vehicles,
       count(*) FILTER (WHERE is_delayed)::BIGINT AS delayed_visits
FROM arrival_history GROUP BY ALL"""

VEHICLE_DAILY_ACTIVITY_SQL = _HW + """
SELECT mode, vehicle, activity_date, count(*)::BIGINT AS visits,
       count(DISTINCT stop_id)::BIGINT AS stops, list_sort(list_distinct(list(route))) AS routes,
       min(predicted_arrival) AS first_arrival, max(predicted_arrival) AS last_arrival
FROM (SELECT *, CASE WHEN mode = 'train' THEN run_number ELSE vehicle_id END AS vehicle,
             predicted_arrival::DATE AS activity_date FROM arrival_history) h
WHERE vehicle IS NOT NULL
GROUP BY mode, vehicle, activity_date"""

PREDICTION_LEAD_TIMES_SQL = "WITH " + HISTORY_CTES + """,
b AS (SELECT mode, route, (floor(minutes_away / 5) * 5)::BIGINT AS bucket_start,
             count(*)::BIGINT AS row_count
      FROM combined GROUP BY ALL)
SELECT mode, route, bucket_start, row_count,
       row_count * 100.0 / sum(row_count) OVER (PARTITION BY mode, route) AS share_pct
FROM b"""

PREDICTION_STABILITY_SQL = "WITH " + HISTORY_CTES + """,
firsts AS (
    SELECT mode, vehicle, stop_id, visit_number, predicted_arrival AS first_arrival, n FROM (
        SELECT *, count(*) OVER (PARTITION BY mode, vehicle, stop_id, visit_number) AS n,
               row_number() OVER (PARTITION BY mode, vehicle, stop_id, visit_number
                                  ORDER BY collected_at, predicted_arrival, prediction_made_at) AS rn
        FROM numbered) x WHERE rn = 1
),
finals AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mode, vehicle, stop_id, visit_number
            ORDER BY collected_at DESC NULLS LAST, predicted_arrival DESC NULLS LAST,
                     prediction_made_at DESC NULLS LAST, mode DESC NULLS LAST,
                     run_number DESC NULLS LAST, vehicle_id DESC NULLS LAST, route DESC NULLS LAST,
                     stop_name DESC NULLS LAST, stop_id DESC NULLS LAST,
                     destination DESC NULLS LAST, is_delayed DESC NULLS LAST,
                     hour_of_day DESC NULLS LAST, day_of_week DESC NULLS LAST,
                     day_name DESC NULLS LAST, minutes_away DESC NULLS LAST) AS rn
        FROM numbered) x WHERE rn = 1
)
SELECT f.mode, f.route, f.hour_of_day, count(*)::BIGINT AS visits,
       count(*) FILTER (WHERE s.n >= 2)::BIGINT AS multi_poll_visits,
       avg(abs(epoch(f.predicted_arrival) - epoch(s.first_arrival))) AS mean_abs_drift_seconds,
       count(*) FILTER (WHERE abs(epoch(f.predicted_arrival) - epoch(s.first_arrival)) > 120)::BIGINT
         AS moved_over_2min
FROM finals f JOIN firsts s
  ON f.mode = s.mode AND f.vehicle IS NOT DISTINCT FROM s.vehicle
 AND f.stop_id IS NOT DISTINCT FROM s.stop_id AND f.visit_number = s.visit_number
GROUP BY f.mode, f.route, f.hour_of_day"""

_SERVICES = """,
services AS (
    SELECT DISTINCT mode, route, destination, stop_name, stop_id FROM headway_stats
    WHERE mode IS NOT NULL AND route IS NOT NULL AND destination IS NOT NULL
      AND stop_name IS NOT NULL AND stop_id IS NOT NULL
)"""


def _rollup_sql(source: str, keys: str, where: str = "TRUE") -> str:
    """Count-weighted roll-up of statistics rows per service, rounded half away from zero."""
    def wmean(col: str) -> str:
        s = f"sum(round(h.{col} * 10)::BIGINT * h.observation_count)"
        n = "sum(h.observation_count)"
        return f"(((2 * {s} + {n}) // (2 * {n}))::BIGINT / 10.0)"
    return f"""
SELECT s.mode, s.route, s.destination, s.stop_name, {keys},
       sum(h.observation_count)::BIGINT AS observation_count,
       {wmean("avg_headway_minutes")} AS avg_headway_minutes,
       {wmean("p90_headway_minutes")} AS p90_headway_minutes,
       max(h.max_headway_minutes)::BIGINT AS max_headway_minutes
FROM {source} h JOIN services s
  ON h.mode = s.mode AND h.route = s.route AND h.destination = s.destination AND h.stop_id = s.stop_id
WHERE {where}
GROUP BY ALL"""


_CELL_KEYS = "h.hour_of_day, h.day_of_week, h.day_name"
HEADWAY_HEATMAP_SQL = _HW + _SERVICES + _rollup_sql("headway_stats", _CELL_KEYS)
HEATMAP_WEEKDAYS_RECENT_SQL = _HW + _SERVICES + _rollup_sql(
    "headway_stats", _CELL_KEYS,
    "h.day_of_week BETWEEN 1 AND 5 AND h.collected_date >= DATE '2026-03-28' - INTERVAL 7 DAY")
HEATMAP_WEEKENDS_SQL = _HW + _SERVICES + _rollup_sql("headway_stats", _CELL_KEYS, "h.day_of_week IN (0, 6)")
HEADWAY_TREND_SQL = _HW + _SERVICES + _rollup_sql("headway_stats", "h.collected_date")

_HEATMAP_CTE = _SERVICES + ",\nheatmap AS (" + _rollup_sql("headway_stats", _CELL_KEYS) + "\n)"

HEADWAY_SUMMARY_SQL = _HW + _HEATMAP_CTE + """,
sums AS (
    SELECT mode, route, destination, stop_name, sum(observation_count)::BIGINT AS n,
           sum(round(avg_headway_minutes * 10)::BIGINT * observation_count)::BIGINT AS s_avg,
           sum(round(p90_headway_minutes * 10)::BIGINT * observation_count)::BIGINT AS s_p90,
           max(max_headway_minutes)::BIGINT AS max_headway_minutes
    FROM heatmap GROUP BY ALL
)
SELECT mode, route, destination, stop_name, n AS observation_count,
       (CASE WHEN 2 * (s_avg % n) > n OR (2 * (s_avg % n) = n AND (s_avg // n) % 2 = 1)
             THEN s_avg // n + 1 ELSE s_avg // n END) / 10.0 AS avg_headway_minutes,
       (CASE WHEN 2 * (s_p90 % n) > n OR (2 * (s_p90 % n) = n AND (s_p90 // n) % 2 = 1)
             THEN s_p90 // n + 1 ELSE s_p90 // n END) / 10.0 AS p90_headway_minutes,
       max_headway_minutes
FROM sums"""


def _matrix_sql(source: str, keys: str, metric: str) -> str:
    hours = ",\n       ".join(
        f"max(CASE WHEN hour_of_day = {h} THEN {metric} END)::DOUBLE AS hour_{h}" for h in range(24))
    return f"""
SELECT {keys}, day_name, day_of_week, ((day_of_week + 6) % 7)::BIGINT AS weekday_order,
       {hours}
FROM {source} GROUP BY {keys}, day_name, day_of_week"""


HEATMAP_MATRIX_SQL = _HW + _HEATMAP_CTE + _matrix_sql(
    "heatmap", "mode, route, destination, stop_name", "avg_headway_minutes")

ON_TIME_MATRIX_SQL = "WITH " + OBSERVATION_CTES + f""",
rates AS (
    SELECT mode, route, hour_of_day, day_of_week, day_name,
           {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time
    FROM observations WHERE route IS NOT NULL
    GROUP BY mode, route, hour_of_day, day_of_week, day_name
)""" + _matrix_sql("rates", "mode, route", "pct_on_time")

LIST_MODES_SQL = _HW + """
SELECT mode, upper(left(mode, 1)) || lower(substr(mode, 2)) AS label,
       row_number() OVER (ORDER BY mode)::BIGINT AS position
FROM (SELECT DISTINCT mode FROM headway_stats WHERE mode IS NOT NULL) m"""

LIST_ROUTES_SQL = _HW + """
SELECT mode, route, label,
       row_number() OVER (PARTITION BY mode ORDER BY
           CASE WHEN regexp_full_match(label, '[0-9]+') THEN label::DECIMAL(38, 0) END NULLS LAST,
           label, route)::BIGINT AS position
FROM (SELECT DISTINCT mode, route,
             CASE route WHEN 'Brn' THEN 'Brown' WHEN 'P' THEN 'Purple' ELSE route END AS label
      FROM headway_stats WHERE mode IS NOT NULL AND route IS NOT NULL) r"""

LIST_DESTINATIONS_SQL = _HW + """
SELECT mode, route, destination,
       row_number() OVER (PARTITION BY mode, route ORDER BY destination)::BIGINT AS position
FROM (SELECT DISTINCT mode, route, destination FROM headway_stats
      WHERE mode IS NOT NULL AND route IS NOT NULL AND destination IS NOT NULL) d"""

LIST_STOPS_SQL = _HW + """
SELECT mode, route, destination, stop_name, stop_ids,
       row_number() OVER (PARTITION BY mode, route, destination
                          ORDER BY stop_name NULLS LAST)::BIGINT AS position
FROM (SELECT mode, route, destination, stop_name,
             list_sort(list_distinct(list(stop_id))) AS stop_ids
      FROM headway_stats
      WHERE mode IS NOT NULL AND route IS NOT NULL AND destination IS NOT NULL
      GROUP BY ALL) s"""

GTFS_SCHEDULED_ARRIVALS_SQL = """
SELECT st.trip_id, st.stop_id, st.arrival_time AS scheduled_arrival_time,
       st.departure_time AS scheduled_departure_time, st.stop_sequence, s.stop_name, s.stop_lat,
       s.stop_lon, t.route_id, t.direction_id, t.service_id
FROM gtfs_stop_times st
JOIN gtfs_stops s ON st.stop_id = s.stop_id
JOIN gtfs_trips t ON st.trip_id = t.trip_id"""

_SERVICE_DAYS_CTE = """
cal AS (
    SELECT service_id, try_strptime(start_date, '%Y%m%d')::DATE AS s,
           try_strptime(end_date, '%Y%m%d')::DATE AS e,
           [sunday, monday, tuesday, wednesday, thursday, friday, saturday] AS flags
    FROM gtfs_calendar
    WHERE regexp_full_match(start_date, '[0-9]{8}') AND regexp_full_match(end_date, '[0-9]{8}')
),
weekly AS (
    SELECT service_id, d::DATE AS service_date
    FROM cal, generate_series(s, e, INTERVAL 1 DAY) g(d)
    WHERE s IS NOT NULL AND e IS NOT NULL AND flags[dayofweek(d) + 1] = '1'
),
exc AS (
    SELECT service_id, try_strptime(date, '%Y%m%d')::DATE AS service_date, exception_type
    FROM gtfs_calendar_dates WHERE regexp_full_match(date, '[0-9]{8}')
),
service_days AS (
    SELECT service_id, service_date FROM weekly w
    WHERE NOT EXISTS (SELECT 1 FROM exc x WHERE x.exception_type = '2'
                      AND x.service_id = w.service_id AND x.service_date = w.service_date)
    UNION
    SELECT service_id, service_date FROM exc WHERE exception_type = '1' AND service_date IS NOT NULL
)"""

GTFS_SERVICE_DAYS_SQL = "WITH " + _SERVICE_DAYS_CTE + "\nSELECT * FROM service_days"

GTFS_TRIPS_PER_ROUTE_DAY_SQL = "WITH " + _SERVICE_DAYS_CTE + """
SELECT t.route_id, r.route_type, d.service_date, count(*)::BIGINT AS trips
FROM gtfs_trips t JOIN service_days d ON t.service_id = d.service_id
JOIN gtfs_routes r ON r.route_id = t.route_id
GROUP BY t.route_id, r.route_type, d.service_date"""

SCHEDULED_HEADWAYS_SQL = """
WITH st AS (SELECT DISTINCT * FROM gtfs_stop_times),
parsed AS (
    SELECT t.route_id, t.direction_id, st.stop_id, t.service_id,
           regexp_extract(arrival_time, '^(\\d+):([0-5]\\d):([0-5]\\d)$', 1)::BIGINT * 3600
         + regexp_extract(arrival_time, '^(\\d+):([0-5]\\d):([0-5]\\d)$', 2)::BIGINT * 60
         + regexp_extract(arrival_time, '^(\\d+):([0-5]\\d):([0-5]\\d)$', 3)::BIGINT AS secs
    FROM st JOIN gtfs_trips t ON st.trip_id = t.trip_id
    WHERE regexp_full_match(arrival_time, '(\\d+):([0-5]\\d):([0-5]\\d)')
),
gaps AS (
    SELECT *, secs - lag(secs) OVER (PARTITION BY route_id, direction_id, stop_id, service_id
                                     ORDER BY secs) AS gap
    FROM parsed
)
SELECT route_id, direction_id, stop_id, service_id, (secs // 3600)::BIGINT AS hour,
       count(*)::BIGINT AS scheduled_arrivals, count(gap)::BIGINT AS gaps,
       avg(gap / 60.0) AS mean_gap_minutes, max(gap / 60.0) AS max_gap_minutes
FROM gaps GROUP BY ALL"""

STOP_HEADWAY_MAP_SQL = _HW + """
SELECT h.mode, h.stop_id, s.stop_name, TRY_CAST(s.stop_lat AS DOUBLE) AS stop_lat,
       TRY_CAST(s.stop_lon AS DOUBLE) AS stop_lon, count(*)::BIGINT AS observation_count,
       avg(h.headway_minutes) AS mean_headway_minutes, list_sort(list_distinct(list(h.route))) AS routes
FROM headways h JOIN gtfs_stops s ON h.stop_id = s.stop_id
GROUP BY h.mode, h.stop_id, s.stop_name, s.stop_lat, s.stop_lon"""

UNKNOWN_STOPS_SQL = """
WITH ids AS (
    SELECT 'bus' AS mode, 'stop' AS id_kind, stop_id, collected_at FROM raw_bus_predictions
    UNION ALL SELECT 'train', 'platform', stop_id, collected_at FROM raw_train_arrivals
    UNION ALL SELECT 'train', 'station', station_id, collected_at FROM raw_train_arrivals
)
SELECT mode, id_kind, stop_id, count(*)::BIGINT AS row_count, min(collected_at) AS first_seen,
       max(collected_at) AS last_seen
FROM ids
WHERE stop_id IS NOT NULL AND stop_id NOT IN (SELECT stop_id FROM gtfs_stops)
GROUP BY ALL"""

RAW_ROW_COUNTS_SQL = """
SELECT 'raw_train_arrivals' AS table_name, count(*)::BIGINT AS row_count,
       count(*) FILTER (WHERE collected_at < TIMESTAMP '2026-03-21 12:00:00')::BIGINT AS due_count
FROM raw_train_arrivals
UNION ALL
SELECT 'raw_bus_predictions', count(*)::BIGINT,
       count(*) FILTER (WHERE collected_at < TIMESTAMP '2026-03-21 12:00:00')::BIGINT
FROM raw_bus_predictions"""


def _coverage(table: str, mode: str) -> str:
    return f"""
SELECT '{mode}' AS mode, g.h AS hour_start, count(r.collected_at)::BIGINT AS row_count,
       count(DISTINCT date_trunc('minute', r.collected_at))::BIGINT AS active_minutes
FROM (SELECT unnest(generate_series(date_trunc('hour', min(collected_at)),
                                    date_trunc('hour', max(collected_at)), INTERVAL 1 HOUR)) AS h
      FROM {table}) g
LEFT JOIN {table} r ON date_trunc('hour', r.collected_at) = g.h
GROUP BY g.h"""


POLL_COVERAGE_SQL = _coverage("raw_train_arrivals", "train") + "\nUNION ALL" + _coverage(
    "raw_bus_predictions", "bus")


def _duplicates(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, collected_at::DATE AS collected_date,
       sum(n)::BIGINT AS total_rows, count(*)::BIGINT AS distinct_rows,
       (sum(n) - count(*))::BIGINT AS extra_copies
FROM (SELECT *, count(*) AS n FROM {table} GROUP BY ALL) x
GROUP BY collected_at::DATE"""


DUPLICATE_RAW_ROWS_SQL = _duplicates("raw_train_arrivals") + "\nUNION ALL" + _duplicates("raw_bus_predictions")


def _backfill(table: str, mode: str) -> str:
    return f"""
SELECT '{mode}' AS mode, collected_at::DATE AS collected_date, count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE collected_at > prediction_made_at + INTERVAL 1 HOUR)::BIGINT AS backfilled_rows,
       count(*) FILTER (WHERE prediction_made_at IS NULL)::BIGINT AS unknown_rows,
       max(floor(date_diff('microsecond', prediction_made_at, collected_at) / 60000000.0))::BIGINT
         AS max_delay_minutes
FROM {table} GROUP BY collected_at::DATE"""


BACKFILL_REPORT_SQL = _backfill("raw_train_arrivals", "train") + "\nUNION ALL" + _backfill(
    "raw_bus_predictions", "bus")

STOP_NAME_VARIANTS_SQL = """
WITH names AS (
    SELECT 'bus' AS mode, stop_name AS name, stop_id AS id FROM raw_bus_predictions
    UNION ALL SELECT 'train', station_name, station_id FROM raw_train_arrivals
),
norm AS (
    SELECT mode, name, id,
           lower(regexp_replace(regexp_replace(name, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')) AS nn
    FROM names WHERE name IS NOT NULL
)
SELECT mode, nn AS normalized_name, list_sort(list_distinct(list(name))) AS spellings,
       list_sort(list_distinct(list(id))) AS stop_ids, count(*)::BIGINT AS row_count
FROM norm GROUP BY mode, nn
HAVING count(DISTINCT name) > 1 OR count(DISTINCT id) > 1"""

QUALITY_CHECKS_SQL = "WITH " + OBSERVATION_CTES + f""",
rates AS (
    SELECT count(*) AS observation_count,
           {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time
    FROM observations GROUP BY mode, route, hour_of_day, day_of_week, day_name
),
f AS (
    SELECT 'stage_train' AS model, 'run_number' AS column_name, 'not_null' AS check_name,
           (SELECT count(*) FROM stage_train WHERE run_number IS NULL) AS failures
    UNION ALL SELECT 'stage_train', 'route', 'not_null', (SELECT count(*) FROM stage_train WHERE route IS NULL)
    UNION ALL SELECT 'stage_train', 'minutes_away', 'not_null',
                     (SELECT count(*) FROM stage_train WHERE minutes_away IS NULL)
    UNION ALL SELECT 'stage_train', 'route', 'accepted_values',
                     (SELECT count(*) FROM stage_train
                      WHERE route NOT IN ('Red', 'Blue', 'Brn', 'G', 'Org', 'P', 'Pink', 'Y'))
    UNION ALL SELECT 'stage_bus', 'route', 'not_null', (SELECT count(*) FROM stage_bus WHERE route IS NULL)
    UNION ALL SELECT 'stage_bus', 'stop_id', 'not_null', (SELECT count(*) FROM stage_bus WHERE stop_id IS NULL)
    UNION ALL SELECT 'on_time_by_route_hour', 'pct_on_time', 'not_null',
                     (SELECT count(*) FROM rates WHERE pct_on_time IS NULL)
    UNION ALL SELECT 'on_time_by_route_hour', 'observation_count', 'not_null',
                     (SELECT count(*) FROM rates WHERE observation_count IS NULL)
)
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM f"""

_FEED_ROWS = """
SELECT 'train' AS feed, collected_at, payload FROM train_feed_payloads
UNION ALL SELECT 'bus', collected_at, payload FROM bus_feed_payloads"""

_CTE_NAMES = ["stage_train", "stage_bus", "combined", "numbered", "arrival_history", "gaps",
              "headways", "headway_stats", "train_observations", "bus_observations", "observations"]


def _scoped(ctes: str, prefix: str, until: str | None) -> str:
    """A CTE chain with its names prefixed and, optionally, raw rows cut at ``until``."""
    out = ctes
    for name in _CTE_NAMES:
        out = re.sub(rf"\b{name}\b", f"{prefix}{name}", out)
    if until:
        for raw in ("raw_train_arrivals", "raw_bus_predictions"):
            out = re.sub(rf"FROM {raw}\b",
                         f"FROM (SELECT * FROM {raw} WHERE collected_at <= TIMESTAMP '{until}') {raw}", out)
    return out


_SPLIT = "2026-03-15 12:00:00"

NEW_ROWS_AFTER_WATERMARK_SQL = "WITH " + _scoped(OBSERVATION_CTES, "s_", _SPLIT) + ",\n" + _scoped(
    STAGED_CTES, "a_", None) + """,
mark AS (SELECT coalesce(max(collected_at), TIMESTAMP '1970-01-01 00:00:00') AS ts FROM s_observations)
SELECT 'train' AS mode, run_number AS vehicle, stop_id, route, predicted_arrival, collected_at, is_delayed
FROM a_stage_train WHERE collected_at > (SELECT ts FROM mark)
UNION ALL
SELECT 'bus', vehicle_id, stop_id, route, predicted_arrival, collected_at, is_delayed
FROM a_stage_bus WHERE collected_at > (SELECT ts FROM mark)"""

HEADWAY_STATS_INCREMENTAL_SQL = ("WITH " + _scoped(HISTORY_CTES, "s_", _SPLIT) + ",\n"
                                 + _scoped(HISTORY_CTES, "a_", None) + """,
latest AS (SELECT coalesce(max(collected_date), DATE '1970-01-01') AS d FROM s_headway_stats),
fresh AS (SELECT * FROM a_headway_stats WHERE collected_date >= (SELECT d FROM latest) - 1)
SELECT * FROM s_headway_stats s
WHERE NOT EXISTS (
    SELECT 1 FROM fresh n
    WHERE n.mode IS NOT DISTINCT FROM s.mode AND n.route IS NOT DISTINCT FROM s.route
      AND n.stop_id IS NOT DISTINCT FROM s.stop_id AND n.destination IS NOT DISTINCT FROM s.destination
      AND n.hour_of_day IS NOT DISTINCT FROM s.hour_of_day
      AND n.day_of_week IS NOT DISTINCT FROM s.day_of_week
      AND n.collected_date IS NOT DISTINCT FROM s.collected_date)
UNION ALL
SELECT * FROM fresh""")

EXPORT_MARTS_SQL = "WITH " + _scoped(HISTORY_CTES, "h_", None) + ",\n" + _scoped(OBSERVATION_CTES, "o_", None) + """
SELECT 'on_time_by_route_hour' AS mart_name, count(*)::BIGINT AS row_count
FROM (SELECT DISTINCT mode, route, hour_of_day, day_of_week, day_name FROM o_observations) r
UNION ALL SELECT 'arrival_history', count(*)::BIGINT FROM h_arrival_history
UNION ALL SELECT 'headway_stats', count(*)::BIGINT FROM h_headway_stats"""

# A stream's final result equals the batch build over all its rows.
ON_TIME_STREAM_SQL = ON_TIME_BY_ROUTE_HOUR_SQL
ARRIVAL_HISTORY_STREAM_SQL = ARRIVAL_HISTORY_SQL

PREDICTION_ERROR_BY_LEAD_SQL = "WITH " + HISTORY_CTES + """,
finals AS (
    SELECT mode, vehicle, stop_id, visit_number, predicted_arrival AS final_arrival FROM (
        SELECT *, row_number() OVER (
            PARTITION BY mode, vehicle, stop_id, visit_number
            ORDER BY collected_at DESC NULLS LAST, predicted_arrival DESC NULLS LAST,
                     prediction_made_at DESC NULLS LAST, mode DESC NULLS LAST,
                     run_number DESC NULLS LAST, vehicle_id DESC NULLS LAST, route DESC NULLS LAST,
                     stop_name DESC NULLS LAST, stop_id DESC NULLS LAST,
                     destination DESC NULLS LAST, is_delayed DESC NULLS LAST,
                     hour_of_day DESC NULLS LAST, day_of_week DESC NULLS LAST,
                     day_name DESC NULLS LAST, minutes_away DESC NULLS LAST) AS rn
        FROM numbered) x WHERE rn = 1
),
errors AS (
    SELECT n.mode, n.route, (floor(n.minutes_away / 5) * 5)::BIGINT AS bucket_start,
           abs(epoch(n.predicted_arrival) - epoch(f.final_arrival)) AS e
    FROM numbered n JOIN finals f
      ON n.mode = f.mode AND n.vehicle IS NOT DISTINCT FROM f.vehicle
     AND n.stop_id IS NOT DISTINCT FROM f.stop_id AND n.visit_number = f.visit_number
)
SELECT mode, route, bucket_start, count(*)::BIGINT AS row_count, avg(e) AS mean_abs_error_seconds,
       quantile_cont(e, 0.9) AS p90_abs_error_seconds
FROM errors GROUP BY ALL"""

STOP_ON_TIME_BY_HOUR_SQL = "WITH " + OBSERVATION_CTES + f"""
SELECT mode, route, stop_id, hour_of_day, day_of_week, day_name, count(*)::BIGINT AS observation_count,
       count(*) FILTER (WHERE NOT is_delayed)::BIGINT AS on_time_count,
       count(*) FILTER (WHERE is_delayed)::BIGINT AS delayed_count,
       {_pct("count(*) FILTER (WHERE NOT is_delayed)", "count(*)")} AS pct_on_time,
       {_pct("count(*) FILTER (WHERE is_delayed)", "count(*)")} AS pct_delayed
FROM observations GROUP BY mode, route, stop_id, hour_of_day, day_of_week, day_name"""

TRANSFER_WAITS_SQL = "WITH " + HISTORY_CTES + """,
v AS (SELECT mode, stop_id, route, destination, predicted_arrival AS t FROM arrival_history
      WHERE route IS NOT NULL AND stop_id IS NOT NULL),
services AS (SELECT DISTINCT mode, stop_id, route, destination FROM v),
waits AS (
    SELECT v.mode, v.stop_id, v.route AS from_route, s.route AS to_route, s.destination AS to_destination,
           date_diff('minute', date_trunc('minute', v.t), date_trunc('minute', (
               SELECT min(n.t) FROM v n WHERE n.mode = v.mode AND n.stop_id = v.stop_id AND n.route = s.route
                  AND n.destination IS NOT DISTINCT FROM s.destination AND n.t >= v.t))) AS wait
    FROM v JOIN services s ON s.mode = v.mode AND s.stop_id = v.stop_id AND s.route <> v.route)
SELECT mode, stop_id, from_route, to_route, to_destination,
       count(*) FILTER (WHERE wait <= 120)::BIGINT AS connections,
       count(*) FILTER (WHERE wait IS NULL OR wait > 120)::BIGINT AS missed,
       avg(wait) FILTER (WHERE wait <= 120) AS mean_wait_minutes,
       quantile_cont(wait::DOUBLE, 0.9) FILTER (WHERE wait <= 120) AS p90_wait_minutes
FROM waits GROUP BY ALL"""

SERVICE_DELIVERED_SQL = "WITH " + HISTORY_CTES + "," + _SERVICE_DAYS_CTE + """,
ends AS (SELECT min(predicted_arrival) AS a, max(predicted_arrival) AS b FROM arrival_history),
lines AS (SELECT DISTINCT * FROM gtfs_stop_times WHERE regexp_full_match(arrival_time, '[0-9]+:[0-5][0-9]:[0-5][0-9]')),
runs AS (SELECT DISTINCT trip_id, route_id, service_id FROM gtfs_trips),
planned AS (
    SELECT r.route_id AS route, l.stop_id, d.service_date::TIMESTAMP
           + to_seconds(split_part(arrival_time, ':', 1)::BIGINT * 3600 + split_part(arrival_time, ':', 2)::BIGINT * 60
                        + split_part(arrival_time, ':', 3)::BIGINT) AS t
    FROM lines l JOIN runs r USING (trip_id) JOIN service_days d USING (service_id)
    WHERE l.stop_id IN (SELECT stop_id FROM arrival_history WHERE stop_id IS NOT NULL)),
arrivals AS (
    SELECT route, stop_id, t::DATE AS arrival_date, 1 AS planned, 0 AS observed FROM planned, ends WHERE t BETWEEN a AND b
    UNION ALL
    SELECT route, stop_id, predicted_arrival::DATE, 0, 1 FROM arrival_history)
SELECT route, stop_id, arrival_date, sum(planned)::BIGINT AS planned_arrivals, sum(observed)::BIGINT AS observed_visits,
       sum(observed) / nullif(sum(planned), 0) AS delivered_ratio
FROM arrivals WHERE route IS NOT NULL AND stop_id IS NOT NULL GROUP BY ALL"""

SCHEDULE_CHECK_SQL = """
WITH t AS (
    SELECT *, row_number() OVER () AS id, try_cast(stop_sequence AS BIGINT) AS place,
           CASE WHEN regexp_full_match(arrival_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN lpad(arrival_time, 8, '0') END AS a,
           CASE WHEN regexp_full_match(departure_time, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]') THEN lpad(departure_time, 8, '0') END AS d
    FROM gtfs_stop_times),
found AS (
    SELECT 'gtfs_stop_times' AS table_name, 'unknown_trip' AS check_name, count(*) AS failures FROM t
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_trips g WHERE g.trip_id = t.trip_id)
    UNION ALL SELECT 'gtfs_stop_times', 'unknown_stop', count(*) FROM t
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_stops g WHERE g.stop_id = t.stop_id)
    UNION ALL SELECT 'gtfs_stop_times', 'bad_time', count(*) FROM t
    WHERE (a IS NULL AND arrival_time IS NOT NULL) OR (d IS NULL AND departure_time IS NOT NULL)
    UNION ALL SELECT 'gtfs_stop_times', 'time_order', count(DISTINCT x.id)
    FROM t x JOIN t y ON x.trip_id = y.trip_id AND y.place < x.place AND x.a < y.d
    UNION ALL SELECT 'gtfs_trips', 'unknown_route', count(*) FROM gtfs_trips x
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_routes g WHERE g.route_id = x.route_id)
    UNION ALL SELECT 'gtfs_trips', 'unknown_service', count(*) FROM gtfs_trips x
    WHERE NOT EXISTS (SELECT 1 FROM gtfs_calendar g WHERE g.service_id = x.service_id)
      AND NOT EXISTS (SELECT 1 FROM gtfs_calendar_dates g WHERE g.service_id = x.service_id)
    UNION ALL SELECT 'gtfs_stops', 'unknown_parent', count(*) FROM gtfs_stops x
    WHERE parent_station IS NOT NULL AND NOT EXISTS (SELECT 1 FROM gtfs_stops g WHERE g.stop_id = x.parent_station)
    UNION ALL SELECT 'gtfs_calendar', 'reversed_dates', count(*) FROM gtfs_calendar
    WHERE try_strptime(end_date, '%Y%m%d') < try_strptime(start_date, '%Y%m%d'))
SELECT table_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM found"""
