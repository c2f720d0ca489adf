"""DuckDB statements of the audience tables, used to check the Spark jobs."""

from tierlake.plans.marts_sql import BUSINESS_HOURS_FLATTEN_SQL
from tierlake.plans.silver_sql import (SILVER_BUSINESSES_CTE, SILVER_CHECKINS_CTE, SILVER_REVIEWERS_CTE,
                                       SILVER_REVIEWS_CTE, TIPS_TO_SILVER_SQL)

RELATED_BUSINESSES_SQL = f"""
WITH p AS (SELECT DISTINCT business_id, user_id FROM ({SILVER_REVIEWS_CTE}) WHERE business_id IN (SELECT business_id FROM businesses)),
  s AS (SELECT a.business_id, b.business_id AS other, count(*) AS n FROM p a JOIN p b USING (user_id)
        WHERE a.business_id <> b.business_id GROUP BY ALL)
SELECT business_id, rank, other, n FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_id ORDER BY n DESC, other) AS INTEGER) AS rank FROM s)
WHERE rank <= 10
"""

REVIEWER_CHURN_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, year(member_since) AS cohort_year, year(review_ts) AS activity_year
           FROM ({SILVER_REVIEWS_CTE}) JOIN ({SILVER_REVIEWERS_CTE}) USING (user_id) WHERE member_since IS NOT NULL),
  g AS (SELECT a.cohort_year, a.activity_year, count(*) AS n_active, count(*) FILTER (WHERE b.user_id IS NULL) AS n_churned
        FROM a LEFT JOIN a b ON a.user_id = b.user_id AND b.activity_year = a.activity_year + 1 GROUP BY ALL)
SELECT *, n_churned / n_active FROM g WHERE activity_year < (SELECT max(activity_year) FROM a)
"""

UNICODE_SPACES = " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288))

TIP_TEXT_DUPLICATES_SQL = f"""
SELECT lower(trim(text, ({UNICODE_SPACES}))) AS t, count(*), count(DISTINCT user_id), count(DISTINCT business_id)
FROM ({TIPS_TO_SILVER_SQL}) WHERE trim(text, ({UNICODE_SPACES})) <> '' GROUP BY t HAVING count(*) > 1
"""

BUSINESS_OPEN_HOURS_COVERAGE_SQL = f"""
WITH b AS (SELECT business_id, city FROM ({SILVER_BUSINESSES_CTE}) WHERE is_open),
  w AS (SELECT CAST(range AS INTEGER) AS h FROM range(168)),
  c AS (SELECT city, count(*) AS n FROM b GROUP BY city),
  o AS (SELECT business_id, (weekday - 1) * 1440 + open_minute AS o, (weekday - 1) * 1440 + close_minute AS c
        FROM ({BUSINESS_HOURS_FLATTEN_SQL}) WHERE weekday IS NOT NULL),
  n AS (SELECT city, h, count(DISTINCT business_id) AS n_open FROM b JOIN o USING (business_id)
        JOIN w ON (60 * h >= o AND 60 * h < c) OR (60 * h + 10080 >= o AND 60 * h + 10080 < c) GROUP BY ALL)
SELECT city, h // 24 + 1, h % 24, c.n, coalesce(n_open, 0), coalesce(n_open, 0) / c.n
FROM c CROSS JOIN w LEFT JOIN n USING (city, h)
"""

BUSINESS_ACTIVITY_TIMELINE_SQL = f"""
SELECT 'review', business_id, user_id, review_ts, review_date, review_id, stars, NULL, text FROM ({SILVER_REVIEWS_CTE})
UNION ALL SELECT 'tip', business_id, user_id, tip_ts, CAST(tip_ts AS DATE), NULL, NULL, compliment_count, text FROM ({TIPS_TO_SILVER_SQL})
UNION ALL SELECT 'checkin', business_id, NULL, checkin_ts, CAST(checkin_ts AS DATE), NULL, NULL, NULL, NULL FROM ({SILVER_CHECKINS_CTE})
"""
