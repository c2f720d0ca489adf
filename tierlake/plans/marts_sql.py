"""DuckDB statements of the gold marts, used to check the Spark jobs."""

from tierlake.plans.silver_sql import (SILVER_BUSINESSES_CTE, SILVER_CHECKINS_CTE,
                                       SILVER_REVIEWERS_CTE, SILVER_REVIEWS_CTE, TIPS_TO_SILVER_SQL)

WITH_SILVER = f"""
WITH sr AS ({SILVER_REVIEWS_CTE}),
     sb AS ({SILVER_BUSINESSES_CTE}),
     su AS ({SILVER_REVIEWERS_CTE}),
     rc AS (SELECT sr.*, sb.city FROM sr LEFT JOIN sb USING (business_id)),
     rci AS (SELECT sr.*, sb.city FROM sr JOIN sb USING (business_id))
"""

GOLD_DAILY_CITY_ACTIVITY_SQL = WITH_SILVER + """
SELECT review_date, city, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
  avg(stars) AS avg_stars, count(*) FILTER (WHERE stars = 5) AS n_five_star
FROM rc GROUP BY review_date, city
"""

TABLE_PREVIEW_SQL = f"""
SELECT * FROM ({GOLD_DAILY_CITY_ACTIVITY_SQL})
ORDER BY review_date DESC, city ASC NULLS LAST LIMIT 20
"""

REVIEWER_SUMMARY_SQL = WITH_SILVER + """
SELECT user_id, count(*) AS n_reviews, avg(stars) AS avg_stars,
  count(DISTINCT business_id) AS n_businesses, count(DISTINCT city) AS n_cities,
  min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts,
  count(*) FILTER (WHERE stars = 5) / count(*) AS share_five_star
FROM rc GROUP BY user_id
"""

BUSINESS_REVIEW_SUMMARY_SQL = WITH_SILVER + """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
  avg(stars) AS avg_stars, stddev_samp(stars) AS stddev_stars,
  quantile_cont(stars, 0.5) AS median_stars,
  min(review_ts) AS first_review_ts, max(review_ts) AS last_review_ts
FROM sr GROUP BY business_id
"""

CITY_MONTHLY_GROWTH_SQL = WITH_SILVER + """
, m AS (SELECT city, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS n
        FROM rci GROUP BY ALL)
SELECT a.city, a.month, a.n AS n_reviews, coalesce(b.n, 0) AS n_reviews_prev_year,
  CASE WHEN coalesce(b.n, 0) > 0 THEN a.n / b.n - 1 END AS growth
FROM m a LEFT JOIN m b ON a.city = b.city AND b.month = CAST(a.month - INTERVAL 12 MONTH AS DATE)
"""

REVIEW_ENRICH_DIMENSIONS_SQL = WITH_SILVER + """
SELECT sr.review_id, sr.business_id, sr.user_id, sr.stars, sr.review_date,
  sb.name AS business_name, sb.city, sb.state, sb.categories,
  su.name AS reviewer_name, su.member_since, su.fans
FROM sr LEFT JOIN sb USING (business_id) LEFT JOIN su USING (user_id)
"""

ORPHAN_REVIEWS_SQL = WITH_SILVER + """
SELECT review_id, business_id, user_id,
  business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL) AS missing_business,
  user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL) AS missing_user
FROM sr
WHERE business_id NOT IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL)
   OR user_id NOT IN (SELECT user_id FROM reviewers WHERE user_id IS NOT NULL)
"""

CITY_CATEGORY_ROLLUP_SQL = WITH_SILVER + """
, r AS (SELECT sr.stars, sb.city, sb.categories FROM sr JOIN sb USING (business_id))
SELECT 'city_category' AS level, city, category, count(*) AS n_reviews, avg(stars) AS avg_stars
FROM (SELECT stars, city, unnest(categories) AS category FROM r) GROUP BY city, category
UNION ALL
SELECT 'city', city, NULL, count(*), avg(stars) FROM r GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, count(*), avg(stars) FROM r
"""

STAR_DISTRIBUTION_PIVOT_SQL = WITH_SILVER + """
SELECT city,
  count(*) FILTER (WHERE stars = 1) AS n_1, count(*) FILTER (WHERE stars = 2) AS n_2,
  count(*) FILTER (WHERE stars = 3) AS n_3, count(*) FILTER (WHERE stars = 4) AS n_4,
  count(*) FILTER (WHERE stars = 5) AS n_5, count(*) AS n_total,
  count(*) FILTER (WHERE stars = 5) / count(*) AS share_5
FROM rci GROUP BY city
"""

CHECKIN_HEATMAP_SQL = f"""
WITH c AS ({SILVER_CHECKINS_CTE}),
     d AS (SELECT CAST(range AS INTEGER) AS weekday FROM range(1, 8))
SELECT d.weekday, {', '.join(f"count(c.checkin_ts) FILTER (WHERE hour(c.checkin_ts) = {h}) AS h{h:02d}" for h in range(24))}
FROM d LEFT JOIN c ON isodow(c.checkin_ts) = d.weekday
GROUP BY d.weekday
"""

BUSINESS_RATING_TREND_SQL = WITH_SILVER + """
, m AS (SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month,
          count(*) AS n_reviews, avg(stars) AS avg_stars FROM sr GROUP BY ALL)
SELECT business_id, month, n_reviews, avg_stars,
  avg_stars - lag(avg_stars) OVER w AS change_from_prev,
  sum(n_reviews) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_reviews,
  avg(avg_stars) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM m WINDOW w AS (PARTITION BY business_id ORDER BY month)
"""

TOP_BUSINESSES_PER_CITY_SQL = WITH_SILVER + """
, s AS (SELECT business_id, count(*) AS n_reviews, avg(stars) AS avg_stars FROM sr GROUP BY ALL),
  r AS (SELECT sb.city, row_number() OVER (PARTITION BY sb.city
          ORDER BY s.n_reviews DESC, s.avg_stars DESC, s.business_id) AS rank,
          s.business_id, sb.name, s.n_reviews, s.avg_stars
        FROM s JOIN sb USING (business_id))
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, name, n_reviews, avg_stars FROM r WHERE rank <= 10
"""

BUSINESS_ENGAGEMENT_MART_SQL = WITH_SILVER + f"""
, rv AS (SELECT business_id, count(*) AS n, avg(stars) AS a, max(review_ts) AS t FROM sr GROUP BY ALL),
  tp AS (SELECT business_id, count(*) AS n, max(tip_ts) AS t FROM ({TIPS_TO_SILVER_SQL}) GROUP BY ALL),
  ck AS (SELECT business_id, count(*) AS n, max(checkin_ts) AS t FROM ({SILVER_CHECKINS_CTE}) GROUP BY ALL)
SELECT sb.business_id, sb.city, coalesce(rv.n, 0) AS n_reviews, coalesce(tp.n, 0) AS n_tips,
  coalesce(ck.n, 0) AS n_checkins, rv.a AS avg_stars, list_max([rv.t, tp.t, ck.t]) AS last_activity_ts
FROM sb LEFT JOIN rv USING (business_id) LEFT JOIN tp USING (business_id) LEFT JOIN ck USING (business_id)
"""

BUSINESS_STATS_RECONCILE_SQL = WITH_SILVER + """
, s AS (SELECT business_id, count(*) AS n, avg(stars) AS a FROM sr GROUP BY ALL)
SELECT b.business_id, b.review_count AS stated_count, coalesce(s.n, 0) AS computed_count,
  b.stars AS stated_stars, floor(s.a * 2 + 0.5) / 2 AS computed_stars,
  b.review_count = coalesce(s.n, 0) AS count_matches,
  coalesce(b.stars = floor(s.a * 2 + 0.5) / 2, false) AS stars_match
FROM businesses b LEFT JOIN s USING (business_id)
"""

ELITE_REVIEW_SHARE_SQL = WITH_SILVER + """
, r AS (SELECT rci.city, CAST(year(rci.review_ts) AS INTEGER) AS year,
          coalesce(list_contains(su.elite_years, CAST(year(rci.review_ts) AS INTEGER)), false) AS elite
        FROM rci LEFT JOIN su USING (user_id))
SELECT city, year, count(*) AS n_reviews, count(*) FILTER (WHERE elite) AS n_elite_reviews,
  count(*) FILTER (WHERE elite) / count(*) AS elite_share
FROM r GROUP BY city, year
"""

REVIEWER_COHORTS_SQL = WITH_SILVER + """
, m AS (SELECT user_id, CAST(year(member_since) AS INTEGER) AS cohort_year FROM su WHERE member_since IS NOT NULL),
  z AS (SELECT cohort_year, count(*) AS cohort_size FROM m GROUP BY ALL)
SELECT m.cohort_year, CAST(year(sr.review_ts) AS INTEGER) AS activity_year,
  count(DISTINCT sr.user_id) AS n_active_users, count(*) AS n_reviews, any_value(z.cohort_size) AS cohort_size
FROM sr JOIN m USING (user_id) JOIN z USING (cohort_year)
GROUP BY ALL
"""

MUTUAL_FRIENDSHIPS_SQL = """
WITH e AS (SELECT DISTINCT user_id AS u, unnest(friends) AS f FROM reviewers)
SELECT a.u AS user_a, a.f AS user_b FROM e a JOIN e b ON a.u = b.f AND a.f = b.u WHERE a.u < a.f
"""

REVIEW_TEXT_DUPLICATES_SQL = WITH_SILVER + """
SELECT sha256(lower(trim(text, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))))) AS text_sha256,
  count(*) AS n_reviews, count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
  list_sort(list(review_id)) AS review_ids
FROM sr GROUP BY 1 HAVING count(*) >= 2
"""

_DAYS = ["monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday"]
_SPAN = "regexp_extract(hours.{d}, '^\\s*(\\d+):(\\d+)\\s*-\\s*(\\d+):(\\d+)\\s*$', ['oh', 'om', 'ch', 'cm'])"

BUSINESS_HOURS_FLATTEN_SQL = "WITH d AS (" + " UNION ALL ".join(
    f"SELECT business_id, {i + 1} AS weekday, {_SPAN.format(d=d)} AS p FROM businesses WHERE hours.{d} IS NOT NULL"
    for i, d in enumerate(_DAYS)) + """),
m AS (SELECT business_id, weekday, CAST(p.oh AS INTEGER) * 60 + CAST(p.om AS INTEGER) AS o,
        CAST(p.ch AS INTEGER) * 60 + CAST(p.cm AS INTEGER) AS c FROM d),
n AS (SELECT business_id, weekday, o AS open_minute, CASE WHEN c <= o THEN c + 1440 ELSE c END AS close_minute FROM m)
SELECT business_id, weekday, open_minute, close_minute, close_minute - open_minute = 1440 AS all_day FROM n
UNION ALL
SELECT business_id, NULL, NULL, NULL, NULL FROM businesses WHERE business_id NOT IN (SELECT business_id FROM d)
"""

BUSINESS_CATEGORIES_SQL = f"""
WITH b AS (SELECT business_id, categories AS c FROM ({SILVER_BUSINESSES_CTE}))
SELECT business_id, CAST(i AS INTEGER) AS position, c[i] AS category
FROM (SELECT business_id, c, unnest(generate_series(1, len(c))) AS i FROM b WHERE len(c) > 0)
UNION ALL
SELECT business_id, NULL, NULL FROM b WHERE len(c) = 0
"""

REVIEWER_ROLLING_FEATURES_SQL = WITH_SILVER + """
SELECT a.review_id, a.user_id, a.review_ts,
  count(b.review_id) FILTER (WHERE b.review_ts >= a.review_ts - INTERVAL 30 DAY) AS n_reviews_30d,
  avg(b.stars) FILTER (WHERE b.review_ts >= a.review_ts - INTERVAL 30 DAY) AS avg_stars_30d,
  count(b.review_id) AS n_reviews_365d, avg(b.stars) AS avg_stars_365d
FROM sr a LEFT JOIN sr b ON a.user_id = b.user_id AND b.review_ts < a.review_ts
  AND b.review_ts >= a.review_ts - INTERVAL 365 DAY
GROUP BY a.review_id, a.user_id, a.review_ts
"""
