"""DuckDB statements of the tables for business owners, used to check the Spark jobs."""

from tierlake.plans.silver_sql import SILVER_BUSINESSES_CTE, SILVER_REVIEWS_CTE

LOCAL_COMPETITORS_SQL = f"""
WITH s AS (SELECT business_id, avg(stars) AS avg_stars FROM ({SILVER_REVIEWS_CTE}) GROUP BY business_id),
  b AS (SELECT business_id, radians(latitude) AS lat, radians(longitude) AS lon, categories, avg_stars
        FROM ({SILVER_BUSINESSES_CTE}) LEFT JOIN s USING (business_id)
        WHERE is_open AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
  p AS (SELECT a.business_id, a.avg_stars AS own, o.avg_stars AS other,
          2 * 6371 * asin(sqrt(least(1, sin((o.lat - a.lat) / 2) ** 2
            + cos(a.lat) * cos(o.lat) * sin((o.lon - a.lon) / 2) ** 2))) AS km
        FROM b a JOIN b o ON a.business_id <> o.business_id AND list_has_any(a.categories, o.categories)),
  c AS (SELECT business_id, count(*) AS n, min(km) AS nearest, count(*) FILTER (WHERE other > own) AS better
        FROM p WHERE km <= 5 GROUP BY business_id)
SELECT business_id, coalesce(n, 0), nearest, avg_stars,
  CASE WHEN avg_stars IS NOT NULL THEN 1 + coalesce(better, 0) END
FROM b LEFT JOIN c USING (business_id)
"""

CATEGORY_PRAISE_COMPLAINTS_SQL = f"""
WITH r AS (SELECT c.category, s.stars >= 4 AS good,
             list_distinct(regexp_extract_all(lower(s.text), '[\\p{{L}}\\p{{N}}]+')) AS terms
           FROM ({SILVER_REVIEWS_CTE}) s
           JOIN (SELECT business_id, unnest(categories) AS category FROM ({SILVER_BUSINESSES_CTE})) c USING (business_id)
           WHERE s.stars <> 3),
  g AS (SELECT category, count(*) FILTER (WHERE good) AS g, count(*) FILTER (WHERE NOT good) AS b FROM r GROUP BY category),
  t AS (SELECT category, term, count(*) FILTER (WHERE good) AS n_good, count(*) FILTER (WHERE NOT good) AS n_bad
        FROM (SELECT category, good, unnest(terms) AS term FROM r) GROUP BY ALL),
  s AS (SELECT category, term, n_good, n_bad, round(ln(((n_good + 1) / (g + 2)) / ((n_bad + 1) / (b + 2)))
               / sqrt(1 / (n_good + 1) + 1 / (n_bad + 1)), 6) AS score
        FROM t JOIN g USING (category)),
  k AS (SELECT *, CASE WHEN score > 0 THEN 'praise' ELSE 'complaint' END AS kind FROM s WHERE score <> 0)
SELECT category, kind, CAST(row_number() OVER (PARTITION BY category, kind ORDER BY abs(score) DESC, term) AS INTEGER) AS rank,
  term, n_good, n_bad, score
FROM k QUALIFY rank <= 10
"""
