"""DuckDB statements of the feed jobs, used to check the Spark jobs."""

from tierlake.plans.silver_sql import SILVER_BUSINESSES_CTE

ISO_REGEX = "\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,9})?(Z|[+-]\\d{2}:?\\d{2})?"

BRONZE_CTE = """
SELECT decode(key) AS key, decode(value) AS payload, topic, "partition", "offset",
  timezone('UTC', "timestamp") AS broker_ts, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date
FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM feed_messages)
"""


def _string_field(f: str) -> str:
    return f"CASE WHEN json_type(oj, '$.{f}') = 'VARCHAR' THEN json_extract_string(oj, '$.{f}') END"


def assessed_cte(stars_repair: bool = False, source: str = f"({BRONZE_CTE})") -> str:
    stars_val = ("CASE WHEN json_type(oj, '$.stars') IN ('UBIGINT', 'BIGINT') "
                 "THEN TRY_CAST(json_extract(oj, '$.stars') AS INTEGER) END")
    if stars_repair:
        stars_val = (f"coalesce({stars_val}, CASE WHEN json_extract_string(oj, '$.type') = 'review' "
                     "AND json_type(oj, '$.stars') = 'VARCHAR' "
                     "AND regexp_full_match(json_extract_string(oj, '$.stars'), ' *[1-5] *') "
                     "THEN CAST(trim(json_extract_string(oj, '$.stars')) AS INTEGER) END)")
    s = _string_field
    return f"""
SELECT * EXCLUDE (jv, oj),
  CASE WHEN NOT is_obj THEN ['malformed'] ELSE list_filter([
    CASE WHEN event_id IS NULL THEN 'event_id_required' END,
    CASE WHEN coalesce(type NOT IN ('review', 'tip', 'checkin'), true) THEN 'type_unknown' END,
    CASE WHEN business_id IS NULL THEN 'business_id_required' END,
    CASE WHEN user_id IS NULL THEN 'user_id_required' END,
    CASE WHEN event_ts IS NULL THEN 'ts_invalid' END,
    CASE WHEN type = 'review' AND NOT coalesce(stars0 BETWEEN 1 AND 5, false) THEN 'stars_invalid' END,
    CASE WHEN type IN ('review', 'tip') AND text IS NULL THEN 'text_required' END],
    lambda x: x IS NOT NULL) END AS errors
FROM (
  SELECT *,
    {s('event_id')} AS event_id, {s('type')} AS type, {s('business_id')} AS business_id,
    {s('user_id')} AS user_id,
    CASE WHEN regexp_full_match({s('ts')}, '{ISO_REGEX}') THEN timezone('UTC', TRY_CAST({s('ts')} AS TIMESTAMPTZ)) END AS event_ts,
    {stars_val} AS stars0,
    {s('text')} AS text,
    coalesce(CASE WHEN json_type(oj, '$.schema_version') IN ('UBIGINT', 'BIGINT')
             THEN TRY_CAST(json_extract(oj, '$.schema_version') AS INTEGER) END, 1) AS schema_version,
    {s('lang')} AS lang, {s('device')} AS device
  FROM (SELECT *, CASE WHEN is_obj THEN jv END AS oj FROM (
        SELECT *, coalesce(json_type(jv) = 'OBJECT', false) AS is_obj FROM (
          SELECT *, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS jv
          FROM {source}))))
"""


FEED_DEAD_LETTERS_SQL = f"""
SELECT topic, "partition", "offset", key, payload, broker_ts, errors
FROM ({assessed_cte()}) WHERE len(errors) > 0
"""

KEPT_CTE = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS rn
  FROM ({assessed_cte()}) WHERE len(errors) = 0) WHERE rn = 1
"""

EVENT_SELECT = """
SELECT k.event_id, k.type, k.business_id, k.user_id, k.event_ts,
  CASE WHEN k.type = 'review' THEN k.stars0 END AS stars, k.text, k.schema_version, k.lang, k.device,
  b.city, k."partition", k."offset"
"""

FEED_CONSOLIDATE_BATCH_SQL = f"""
{EVENT_SELECT}
FROM ({KEPT_CTE}) k LEFT JOIN ({SILVER_BUSINESSES_CTE}) b USING (business_id)
"""

INGEST_METRICS_SQL = f"""
WITH j AS ({assessed_cte()}), k AS ({KEPT_CTE})
SELECT j.topic, j."partition", count(*) AS received,
  count(*) FILTER (WHERE len(j.errors) > 0) AS rejected,
  count(*) FILTER (WHERE len(j.errors) = 0 AND k.event_id IS NULL) AS duplicates,
  count(*) FILTER (WHERE k.event_id IS NOT NULL) AS kept,
  max(j."offset") AS max_offset
FROM j LEFT JOIN k ON j.topic = k.topic AND j."partition" = k."partition" AND j."offset" = k."offset"
GROUP BY j.topic, j."partition"
"""

DEAD_LETTER_REPLAY_SQL = f"""
WITH dead AS ({FEED_DEAD_LETTERS_SQL}),
     rj AS ({assessed_cte(True, "(SELECT * EXCLUDE (errors) FROM dead)")}),
     rk AS (SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY broker_ts, "partition", "offset") AS rn
        FROM rj WHERE len(errors) = 0) WHERE rn = 1)
{EVENT_SELECT}
FROM rk k LEFT JOIN ({SILVER_BUSINESSES_CTE}) b USING (business_id)
WHERE k.event_id NOT IN (SELECT event_id FROM ({KEPT_CTE}))
"""

FEED_TO_BRONZE_BATCH_SQL = BRONZE_CTE

REVIEW_LANGUAGE_MIX_SQL = f"""
WITH e AS ({FEED_CONSOLIDATE_BATCH_SQL}),
  g AS (SELECT city, lang, count(*) AS n_events, count(*) FILTER (WHERE type = 'review') AS n_reviews,
          count(*) FILTER (WHERE type = 'tip') AS n_tips FROM e GROUP BY ALL)
SELECT *, n_events / sum(n_events) OVER (PARTITION BY city) AS share_of_city FROM g
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH b AS (SELECT broker_ts, payload AS p FROM ({BRONZE_CTE}) WHERE coalesce(json_valid(payload), false)),
  o AS (SELECT broker_ts, p, unnest(json_keys(p)) AS field FROM b WHERE json_type(p) = 'OBJECT')
SELECT field, CASE json_type(p, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
    WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type,
  count(*), min(broker_ts), max(broker_ts)
FROM o GROUP BY 1, 2
"""
