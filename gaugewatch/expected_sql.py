"""Expected results of the detector's jobs, stated as DuckDB SQL.

Each constant is a query over the stored tables, registered as views under
their own names (``sensor_readings``, ``replica_forecasts``, ``sensors``,
``sites``, ``events``).  They spell out what a job returns in the plainest
terms, whole-series windows included, and serve as the tests' reference.
DuckDB, like Spark, orders NaN above every number, so thresholds guard with
``isnan``.
"""

from __future__ import annotations

_F = ("temperature", "humidity", "moisture", "vibration", "pressure")


def _list(fmt: str, sep: str = ", ") -> str:
    return sep.join(fmt.format(f=f) for f in _F)


_VALID = f"""
valid AS (
  SELECT sensor_id, site_id, data_id, ts_ms, {_list("coalesce({f}, 'NaN'::DOUBLE) AS {f}")}, arrival_ts
  FROM sensor_readings
  WHERE data_id IS NOT NULL AND ts_ms IS NOT NULL
)"""

_READINGS = f"""{_VALID},
readings AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY sensor_id, data_id
      ORDER BY arrival_ts DESC, ts_ms DESC, {_list("{f} DESC")}, site_id DESC NULLS LAST) AS rk
    FROM valid)
  WHERE rk = 1
),
flagged AS (
  SELECT sensor_id, data_id, ts_ms, {_list("{f}")},
         coalesce(pressure > 42 AND NOT isnan(pressure), false) AS is_outlier
  FROM readings
),
clean AS (SELECT * EXCLUDE (is_outlier) FROM flagged WHERE NOT is_outlier),
numbered AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY data_id) AS n FROM clean)"""

_FORECASTS = f"""{_READINGS},
framed AS (
  SELECT sensor_id, data_id, ts_ms, n,
         {_list("CAST(CAST(sum(CAST(CAST({f} AS FLOAT) AS DOUBLE)) OVER w / 100 AS FLOAT) AS DOUBLE) AS {f}")}
  FROM numbered
  WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
),
forecasts AS (
  SELECT sensor_id, data_id, ts_ms + 3000 AS ts_ms, {_list("{f}")} FROM framed WHERE n >= 100
),
bucketed AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id, ts_ms - (ts_ms % 100) ORDER BY ts_ms, data_id) AS rk
    FROM forecasts)
  WHERE rk = 1
)"""

_DISTANCE = "coalesce(sqrt(" + " + ".join(f"(r.{f} - p.{f}) * (r.{f} - p.{f})" for f in _F) + "), 'NaN'::DOUBLE)"
_ALERT = "coalesce(distance > 41 AND NOT isnan(distance), false)"

_SCORES = f"""{_FORECASTS},
scored AS (
  SELECT r.sensor_id, r.data_id, r.ts_ms, {_list("r.{f}")},
         p.data_id AS pred_data_id, {_list("p.{f} AS pred_{f}")},
         {_DISTANCE} AS distance
  FROM clean r JOIN bucketed p ON r.sensor_id = p.sensor_id AND r.ts_ms = p.ts_ms
),
scores AS (SELECT *, {_ALERT} AS is_alert FROM scored)"""

INGESTED_READINGS = f"""WITH {_VALID},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY sensor_id, data_id
    ORDER BY arrival_ts DESC, ts_ms DESC, {_list("{f} DESC")}, site_id DESC NULLS LAST) AS rk
  FROM valid)
SELECT * EXCLUDE (rk) FROM ranked WHERE rk = 1"""

SHAPED_READINGS = f"""SELECT sensor_id, data_id, ts_ms, {_list("coalesce({f}, 'NaN'::DOUBLE) AS {f}")}
FROM sensor_readings WHERE data_id IS NOT NULL AND ts_ms IS NOT NULL"""

REJECTED_ROWS = """SELECT *, CASE WHEN data_id IS NULL THEN 'no_data_id' ELSE 'no_ts' END AS reason
FROM sensor_readings WHERE data_id IS NULL OR ts_ms IS NULL"""

CLEAN_ROWS = f"""SELECT * FROM ({SHAPED_READINGS}) WHERE NOT coalesce(pressure > 42 AND NOT isnan(pressure), false)"""

OUTLIER_ROWS = f"""SELECT * FROM ({SHAPED_READINGS}) WHERE coalesce(pressure > 42 AND NOT isnan(pressure), false)"""

FLAGGED_READINGS = f"""WITH {_READINGS}
SELECT * FROM flagged"""

COUNT_WINDOWS = f"""WITH {_READINGS}
SELECT sensor_id, data_id, n, CAST(least(n, 100) AS INTEGER) AS size,
       list(data_id) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS data_ids
FROM numbered"""

FULL_WINDOWS = f"""SELECT * FROM ({COUNT_WINDOWS}) WHERE n >= 100"""

STRIDED_WINDOWS = f"""SELECT * FROM ({COUNT_WINDOWS}) WHERE n >= 100 AND n % 3 = 0"""

WINDOW_MEAN_FORECASTS = f"""WITH {_FORECASTS}
SELECT * FROM forecasts"""

BUCKETED_FORECASTS = f"""WITH {_FORECASTS}
SELECT * FROM bucketed"""

SCORES = f"""WITH {_SCORES}
SELECT * FROM scores"""

ALERTS = f"""WITH {_SCORES}
SELECT * EXCLUDE (is_alert) FROM scores WHERE is_alert"""

ALERT_INCIDENTS = f"""WITH {_SCORES},
gaps AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY sensor_id ORDER BY ts_ms) > 3000, true) AS opens
  FROM scores WHERE is_alert
),
grouped AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY ts_ms) AS incident FROM gaps
),
summed AS (
  SELECT sensor_id, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS n_alerts, max(distance) AS max_distance,
         arg_min(ts_ms, (-distance, ts_ms)) AS peak_ms, [{_list("sum(({f} - pred_{f}) ** 2)")}] AS apart
  FROM grouped GROUP BY sensor_id, incident
)
SELECT * EXCLUDE (apart), [{_list("'{f}'")}][list_position(apart, list_max(apart))] AS top_feature FROM summed"""

ALERT_LIMITS = f"""WITH {_SCORES},
halved AS (
  SELECT sensor_id, distance, row_number() OVER (PARTITION BY sensor_id ORDER BY ts_ms, data_id, pred_data_id)
         <= count(*) OVER (PARTITION BY sensor_id) // 2 AS calibrates
  FROM scores WHERE NOT isnan(distance)
),
own AS (
  SELECT sensor_id, list_reverse_sort(list(distance))[count(*) // 1000 + 1] AS own_limit
  FROM halved WHERE calibrates GROUP BY sensor_id
),
fleet AS (SELECT list_reverse_sort(list(distance))[count(*) // 1000 + 1] AS fleet_limit FROM halved WHERE calibrates)
SELECT sensor_id, count(*) FILTER (calibrates) AS n_calibration, count(*) FILTER (NOT calibrates) AS n_test,
       own_limit, fleet_limit, count(*) FILTER (NOT calibrates AND distance > 41) AS alerts_now,
       CASE WHEN own_limit IS NOT NULL THEN count(*) FILTER (NOT calibrates AND distance > own_limit) END AS alerts_own,
       CASE WHEN fleet_limit IS NOT NULL THEN count(*) FILTER (NOT calibrates AND distance > fleet_limit) END AS alerts_fleet
FROM halved LEFT JOIN own USING (sensor_id) CROSS JOIN fleet GROUP BY sensor_id, own_limit, fleet_limit"""

BLIND_SPOTS = f"""WITH {_SCORES},
seen AS (SELECT sensor_id, data_id, bool_or(NOT isnan(distance)) AS judged FROM scores GROUP BY ALL),
marked AS (
  SELECT c.sensor_id, c.data_id, c.ts_ms, s.judged,
         count(*) FILTER (s.judged) OVER (PARTITION BY c.sensor_id ORDER BY c.data_id) AS stretch
  FROM clean c LEFT JOIN seen s USING (sensor_id, data_id)
)
SELECT sensor_id, min(data_id) AS first_data_id, max(data_id) AS last_data_id,
       arg_min(ts_ms, data_id) AS start_ms, arg_max(ts_ms, data_id) AS end_ms, count(*) AS n_readings,
       count(*) FILTER (judged IS NULL) AS n_no_forecast, count(*) FILTER (NOT judged) AS n_missing_value
FROM marked WHERE judged IS NOT TRUE GROUP BY sensor_id, stretch"""

UNSCORED_FORECASTS = f"""WITH {_FORECASTS}
SELECT p.sensor_id, p.data_id, p.ts_ms,
       CASE WHEN EXISTS (SELECT 1 FROM flagged o WHERE o.is_outlier AND o.sensor_id = p.sensor_id AND o.ts_ms = p.ts_ms)
            THEN 'outlier' ELSE 'missing' END AS reason
FROM bucketed p
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.sensor_id = p.sensor_id AND c.ts_ms = p.ts_ms)"""

REPLICATED_READINGS = f"""WITH {_READINGS}
SELECT c.*, CAST(r.replica AS INTEGER) AS replica FROM clean c CROSS JOIN range(3) AS r(replica)"""

BUCKETED_REPLICA_FORECASTS = """SELECT *, ts_ms - (((ts_ms % 100) + 100) % 100) AS bucket_start_ms FROM replica_forecasts"""

_QUORUM = f"""usable AS (
  SELECT *, ts_ms - (((ts_ms % 100) + 100) % 100) AS bucket_start_ms FROM replica_forecasts
  WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _F)}
),
ranked AS (
  SELECT *,
         CAST(row_number() OVER (PARTITION BY sensor_id, bucket_start_ms
                                 ORDER BY ts_ms, data_id, replica, emitted_ts, {_list("{f}")}) AS INTEGER) AS rank,
         count(*) OVER (PARTITION BY sensor_id, bucket_start_ms) AS size
  FROM usable
),
quorum AS (
  SELECT sensor_id, bucket_start_ms, rank, replica, data_id, ts_ms, {_list("{f}")}
  FROM ranked WHERE size >= 3 AND rank <= 3
),
means AS (
  SELECT sensor_id, bucket_start_ms, arg_max(data_id, rank) AS data_id, arg_max(ts_ms, rank) AS ts_ms,
         {_list("avg({f}) AS {f}")}
  FROM quorum GROUP BY sensor_id, bucket_start_ms
)"""

QUORUM_MEMBERS = f"""WITH {_QUORUM}
SELECT * FROM quorum"""

QUORUM_MEANS = f"""WITH {_QUORUM}
SELECT * FROM means"""

MISSED_QUORUMS = f"""SELECT sensor_id, ts_ms - (((ts_ms % 100) + 100) % 100) AS bucket_start_ms,
       count(*) FILTER (WHERE {" AND ".join(f"{f} IS NOT NULL" for f in _F)}) AS n_usable,
       count(*) FILTER (WHERE NOT ({" AND ".join(f"{f} IS NOT NULL" for f in _F)})) AS n_failed
FROM replica_forecasts
GROUP BY 1, 2
HAVING n_usable < 3"""

REPLICA_SCORES = f"""WITH {_READINGS}, {_QUORUM},
scored AS (
  SELECT r.sensor_id, r.data_id, r.ts_ms, {_list("r.{f}")},
         p.data_id AS pred_data_id, {_list("p.{f} AS pred_{f}")},
         {_DISTANCE} AS distance
  FROM clean r JOIN means p ON r.sensor_id = p.sensor_id AND r.ts_ms = p.ts_ms
)
SELECT *, {_ALERT} AS is_alert FROM scored"""

READING_FORECAST_PAIRS = f"""WITH {_READINGS}
SELECT r.sensor_id, r.data_id, r.ts_ms, {_list("r.{f}")}, p.data_id AS pred_data_id, p.replica,
       {_list("p.{f} AS pred_{f}")}, p.emitted_ts
FROM clean r JOIN replica_forecasts p ON r.sensor_id = p.sensor_id AND r.ts_ms = p.ts_ms"""

READING_FORECAST_DISTANCES = f"""WITH {_READINGS}
SELECT r.sensor_id, r.data_id, r.ts_ms, {_list("r.{f}")}, p.data_id AS pred_data_id, p.replica,
       {_list("p.{f} AS pred_{f}")}, {_DISTANCE} AS distance
FROM readings r JOIN replica_forecasts p ON r.sensor_id = p.sensor_id AND r.ts_ms = p.ts_ms"""

EVENT_READINGS = """WITH seeded AS (
  SELECT event_id, event_type,
         (event_id * 7919 + user_id * 104729 + CAST(round(value * 100) AS BIGINT)) % 1000003 AS s
  FROM events
)
SELECT event_id + 1 AS data_id,
       1704067200000 + 100 * (event_id + 1) AS ts_ms,
       1 + CAST(s * (s + 15013)  % 1000003 % 180 AS DOUBLE) / 4 AS temperature,
       1 + CAST(s * (s + 224737) % 1000003 % 180 AS DOUBLE) / 4 AS humidity,
       1 + CAST(s * (s + 350377) % 1000003 % 180 AS DOUBLE) / 4 AS moisture,
       1 + CAST(s * (s + 611953) % 1000003 % 180 AS DOUBLE) / 4 AS vibration,
       1 + CAST(s * (s + 882377) % 1000003 % 180 AS DOUBLE) / 4 AS pressure,
       event_type
FROM seeded"""

EVENT_SCORES = f"""WITH ev AS (
  SELECT data_id, ts_ms, {_list("coalesce({f}, 'NaN'::DOUBLE) AS {f}")} FROM ({EVENT_READINGS})
),
clean AS (SELECT * FROM ev WHERE NOT coalesce(pressure > 42 AND NOT isnan(pressure), false)),
numbered AS (SELECT *, row_number() OVER (ORDER BY data_id) AS n FROM clean),
framed AS (
  SELECT data_id, ts_ms, n,
         {_list("CAST(CAST(sum(CAST(CAST({f} AS FLOAT) AS DOUBLE)) OVER w / 100 AS FLOAT) AS DOUBLE) AS {f}")}
  FROM numbered
  WINDOW w AS (ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
),
p AS (SELECT data_id, ts_ms + 3000 AS ts_ms, {_list("{f}")} FROM framed WHERE n >= 100),
scored AS (
  SELECT r.data_id, r.ts_ms, {_list("r.{f}")}, p.data_id AS pred_data_id, {_list("p.{f} AS pred_{f}")},
         {_DISTANCE} AS distance
  FROM clean r JOIN p ON r.ts_ms = p.ts_ms
)
SELECT *, {_ALERT} AS is_alert FROM scored"""

SENSOR_SUMMARY = f"""WITH {_SCORES},
rows_ AS (
  SELECT sensor_id, count(*) AS n_rows, count(*) FILTER (WHERE data_id IS NULL OR ts_ms IS NULL) AS n_rejected
  FROM sensor_readings GROUP BY sensor_id
),
reads AS (
  SELECT sensor_id, count(*) AS n_readings, count(*) FILTER (WHERE is_outlier) AS n_outliers,
         count(*) FILTER (WHERE NOT is_outlier) AS n_clean
  FROM flagged GROUP BY sensor_id
),
fc AS (SELECT sensor_id, count(*) AS n_forecasts FROM bucketed GROUP BY sensor_id),
sc AS (
  SELECT sensor_id, count(*) AS n_scores, count(*) FILTER (WHERE is_alert) AS n_alerts,
         max(distance) FILTER (WHERE NOT isnan(distance)) AS max_distance
  FROM scores GROUP BY sensor_id
)
SELECT r.sensor_id, r.n_rows, r.n_rejected,
       coalesce(d.n_readings, 0) AS n_readings, coalesce(d.n_outliers, 0) AS n_outliers,
       coalesce(d.n_clean, 0) AS n_clean, coalesce(f.n_forecasts, 0) AS n_forecasts,
       coalesce(s.n_scores, 0) AS n_scores, coalesce(s.n_alerts, 0) AS n_alerts, s.max_distance
FROM rows_ r LEFT JOIN reads d USING (sensor_id) LEFT JOIN fc f USING (sensor_id) LEFT JOIN sc s USING (sensor_id)"""

SITE_HOUR_ROLLUP = f"""WITH {_SCORES}
SELECT se.site_id, si.site_code, s.ts_ms - (s.ts_ms % 3600000) AS hour_ms,
       count(*) AS n_scores, count(*) FILTER (WHERE s.is_alert) AS n_alerts,
       max(s.distance) FILTER (WHERE NOT isnan(s.distance)) AS max_distance
FROM scores s
LEFT JOIN sensors se ON se.sensor_id = s.sensor_id
LEFT JOIN sites si ON si.site_id = se.site_id
GROUP BY 1, 2, 3"""

STREAM_FLAGGED_ROWS = f"""SELECT *, coalesce(pressure > 42 AND NOT isnan(pressure), false) AS is_outlier
FROM ({SHAPED_READINGS})"""

_ARRIVAL_NUMBERED = f"""{_VALID},
arrived AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY arrival_ts, data_id, {_list("{f}")}) AS n
  FROM valid WHERE NOT coalesce(pressure > 42 AND NOT isnan(pressure), false)
)"""

STREAM_COUNT_WINDOWS = f"""WITH {_ARRIVAL_NUMBERED}
SELECT sensor_id, n, data_id, CAST(least(n, 100) AS INTEGER) AS size,
       list(data_id) OVER (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS data_ids
FROM arrived"""

STREAM_FORECASTS = f"""WITH {_ARRIVAL_NUMBERED},
framed AS (
  SELECT sensor_id, n, data_id, ts_ms,
         {_list("CAST(CAST(sum(CAST(CAST({f} AS FLOAT) AS DOUBLE)) OVER w / 100 AS FLOAT) AS DOUBLE) AS {f}")}
  FROM arrived
  WINDOW w AS (PARTITION BY sensor_id ORDER BY n ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
)
SELECT sensor_id, n, data_id, ts_ms + 3000 AS ts_ms, {_list("{f}")} FROM framed WHERE n >= 100"""
