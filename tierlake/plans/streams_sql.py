"""DuckDB statements of what the streaming jobs converge to, used to check them."""

from tierlake.plans.feed_sql import BRONZE_CTE, FEED_CONSOLIDATE_BATCH_SQL, KEPT_CTE, assessed_cte
from tierlake.plans.history_sql import BUSINESS_CHANGE_UPSERT_SQL
from tierlake.plans.silver_sql import SILVER_BUSINESSES_CTE

FEED_TO_BRONZE_SQL = BRONZE_CTE

FEED_CONSOLIDATE_SQL = FEED_CONSOLIDATE_BATCH_SQL

STREAM_BATCH_RECONCILE_SQL = f"""
SELECT *, CAST(0 AS BIGINT) AS n_stream, CAST(0 AS BIGINT) AS n_batch
FROM ({FEED_CONSOLIDATE_BATCH_SQL}) WHERE false
"""

STREAM_REVIEW_DEDUP_SQL = f"""
SELECT event_id, "partition", "offset", broker_ts, payload FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS rn
  FROM ({assessed_cte()}) WHERE is_obj AND event_id IS NOT NULL)
WHERE rn = 1
"""

ON_TIME_CTE = f"""
SELECT * FROM ({KEPT_CTE}) WHERE broker_ts <= event_ts + INTERVAL 2 HOUR
"""

STREAM_HOURLY_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 1 HOUR, event_ts) AS window_start,
  time_bucket(INTERVAL 1 HOUR, event_ts) + INTERVAL 1 HOUR AS window_end, type,
  count(*) AS n_events, count(DISTINCT user_id) AS n_users,
  avg(CASE WHEN type = 'review' THEN stars0 END) AS avg_stars
FROM ({ON_TIME_CTE}) GROUP BY ALL
"""

STREAM_CITY_SLIDING_WINDOWS_SQL = f"""
WITH e AS (SELECT k.*, b.city FROM ({ON_TIME_CTE}) k LEFT JOIN ({SILVER_BUSINESSES_CTE}) b USING (business_id)),
  w AS (SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - i * INTERVAL 15 MINUTE AS window_start
        FROM e, range(0, 4) AS r(i))
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, city,
  count(*) AS n_events, count(*) FILTER (WHERE type = 'review') AS n_reviews
FROM w GROUP BY ALL
"""

STREAM_REVIEWER_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, event_ts, type FROM ({ON_TIME_CTE})),
  g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL
                         OR event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
        FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts)),
  s AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS last_event_ts,
  max(event_ts) + INTERVAL 30 MINUTE AS session_end, count(*) AS n_events,
  count(*) FILTER (WHERE type = 'review') AS n_reviews
FROM s GROUP BY user_id, sid
"""

STREAM_LATE_ROUTING_SQL = f"""
SELECT event_id, type, business_id, event_ts, broker_ts,
  (epoch_us(broker_ts) - epoch_us(event_ts)) / 1e6 AS lag_seconds,
  CAST(event_ts AS DATE) AS event_date
FROM ({KEPT_CTE}) WHERE broker_ts > event_ts + INTERVAL 2 HOUR
"""

STREAM_BUSINESS_FEATURES_SQL = f"""
SELECT business_id, count(*) AS n_events, count(*) FILTER (WHERE type = 'review') AS n_reviews,
  count(*) FILTER (WHERE type = 'tip') AS n_tips, count(*) FILTER (WHERE type = 'checkin') AS n_checkins,
  CAST(coalesce(sum(CASE WHEN type = 'review' THEN stars0 END), 0) AS BIGINT) AS sum_stars,
  max(event_ts) AS last_event_ts
FROM ({KEPT_CTE}) GROUP BY business_id
"""

STREAM_BUSINESS_UPSERT_SQL = BUSINESS_CHANGE_UPSERT_SQL
