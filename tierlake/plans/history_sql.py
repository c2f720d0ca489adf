"""DuckDB statements of the business history jobs, used to check the Spark jobs."""

from tierlake.plans.silver_sql import SILVER_REVIEWS_CTE

CHANGES_CTE = "SELECT DISTINCT * FROM business_changes"


def state_at(version_filter: str = "true") -> str:
    return f"""
SELECT business_id, name, city, categories, is_open, stars, changed_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY seq DESC) AS rn
  FROM ({CHANGES_CTE}) WHERE {version_filter})
WHERE rn = 1 AND op <> 'd'
"""


BUSINESS_CHANGE_UPSERT_SQL = state_at()

SCD2_CTE = f"""
WITH c AS (SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY business_id, changed_at ORDER BY seq DESC) AS rn
      FROM ({CHANGES_CTE})) WHERE rn = 1),
  p AS (SELECT *, lag(op) OVER w AS pop, lag(name) OVER w AS pname, lag(city) OVER w AS pcity,
          lag(categories) OVER w AS pcat, lag(is_open) OVER w AS popen, lag(stars) OVER w AS pstars
        FROM c WINDOW w AS (PARTITION BY business_id ORDER BY changed_at)),
  b AS (SELECT *, op <> 'd' AND (pop IS NULL OR pop = 'd' OR name IS DISTINCT FROM pname
          OR city IS DISTINCT FROM pcity OR categories IS DISTINCT FROM pcat
          OR is_open IS DISTINCT FROM popen OR stars IS DISTINCT FROM pstars) AS opens
        FROM p),
  v AS (SELECT *, lead(changed_at) OVER (PARTITION BY business_id ORDER BY changed_at) AS valid_to
        FROM b WHERE opens OR op = 'd')
SELECT business_id, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
  name, city, categories, is_open, stars, seq
FROM v WHERE opens
"""

BUSINESS_SCD2_BUILD_SQL = SCD2_CTE

REVIEW_BUSINESS_VERSION_SQL = f"""
WITH d AS ({SCD2_CTE}), sr AS ({SILVER_REVIEWS_CTE})
SELECT sr.review_id, sr.business_id, sr.review_ts, d.valid_from AS version_valid_from,
  d.name, d.city, d.is_open
FROM sr LEFT JOIN d ON sr.business_id = d.business_id AND d.valid_from <= sr.review_ts
  AND (d.valid_to IS NULL OR d.valid_to > sr.review_ts)
"""

BUSINESS_POINT_IN_TIME_FEATURES_SQL = f"""
WITH c AS (SELECT * FROM (
      SELECT *, row_number() OVER (PARTITION BY business_id, changed_at ORDER BY seq DESC) AS rn
      FROM ({CHANGES_CTE})) WHERE rn = 1),
  sr AS ({SILVER_REVIEWS_CTE}),
  j AS (SELECT sr.review_id, sr.business_id, sr.review_ts, c.changed_at, c.seq, c.op, c.stars, c.is_open
        FROM sr ASOF LEFT JOIN c ON sr.business_id = c.business_id AND sr.review_ts >= c.changed_at)
SELECT review_id, business_id, review_ts,
  CASE WHEN fresh THEN changed_at END AS feature_ts, CASE WHEN fresh THEN seq END AS feature_seq,
  CASE WHEN fresh THEN op END AS op, CASE WHEN fresh THEN stars END AS stars,
  CASE WHEN fresh THEN is_open END AS is_open
FROM (SELECT *, changed_at >= review_ts - INTERVAL 365 DAY AS fresh FROM j)
"""

BUSINESS_EXPORT_RECONCILE_SQL = f"""
WITH e AS (SELECT business_id, name, lower(trim(city, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS city,
             is_open, stars FROM businesses),
  l AS (SELECT business_id, name, lower(trim(city, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS city,
          is_open, stars FROM ({state_at()})),
  j AS (SELECT coalesce(e.business_id, l.business_id) AS business_id,
          e.business_id IS NOT NULL AS in_e, l.business_id IS NOT NULL AS in_l,
          list_filter([CASE WHEN e.name IS DISTINCT FROM l.name THEN 'name' END,
                       CASE WHEN e.city IS DISTINCT FROM l.city THEN 'city' END,
                       CASE WHEN e.is_open IS DISTINCT FROM l.is_open THEN 'is_open' END,
                       CASE WHEN e.stars IS DISTINCT FROM l.stars THEN 'stars' END],
                      lambda x: x IS NOT NULL) AS d
        FROM e FULL OUTER JOIN l ON e.business_id = l.business_id)
SELECT business_id,
  CASE WHEN NOT in_l THEN 'export_only' WHEN NOT in_e THEN 'log_only'
       WHEN len(d) = 0 THEN 'same' ELSE 'differs' END AS status,
  CASE WHEN in_e AND in_l THEN d ELSE []::VARCHAR[] END AS diff_columns
FROM j
"""
