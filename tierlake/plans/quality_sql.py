"""DuckDB statements of the quality jobs, used to check the Spark jobs."""

from tierlake.plans.silver_sql import EDGE_WS, export_ts

REVIEW_EXPECTATIONS_SQL = f"""
WITH r AS (SELECT *, count(*) OVER (PARTITION BY review_id) AS copies,
             business_id IN (SELECT business_id FROM businesses WHERE business_id IS NOT NULL) AS biz
           FROM reviews),
  f AS (SELECT count(*) AS checked,
          count(*) FILTER (WHERE user_id IS NULL) AS user_id_not_null,
          count(*) FILTER (WHERE NOT coalesce(stars IN (1, 2, 3, 4, 5), false)) AS stars_in_range,
          count(*) FILTER (WHERE {export_ts('date')} IS NULL) AS date_parses,
          count(*) FILTER (WHERE text IS NULL OR trim(text, {EDGE_WS}) = '') AS text_not_blank,
          count(*) FILTER (WHERE NOT coalesce(useful >= 0 AND funny >= 0 AND cool >= 0, false)) AS counts_non_negative,
          count(*) FILTER (WHERE copies > 1) AS review_id_unique,
          count(*) FILTER (WHERE NOT coalesce(biz, false)) AS business_exists
        FROM r)
SELECT rule, checked, failed, failed / checked AS fail_rate, failed / checked <= 0.01 AS passed
FROM f UNPIVOT (failed FOR rule IN (user_id_not_null, stars_in_range, date_parses, text_not_blank,
                                     counts_non_negative, review_id_unique, business_exists))
"""

_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
            "date", "ingested_at"]


def _text(c: str, agg: str) -> str:
    if c == "ingested_at":
        return f"strftime({agg}({c}), '%Y-%m-%d %H:%M:%S.%f')"
    if c == "stars":
        return f"CASE WHEN {agg}({c}) = floor({agg}({c})) THEN printf('%.1f', {agg}({c})) ELSE CAST({agg}({c}) AS VARCHAR) END"
    return f"CAST({agg}({c}) AS VARCHAR)"


TABLE_PROFILE_EXACT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_nulls, "
    f"count(DISTINCT {c}) AS n_distinct, {_text(c, 'min')} AS min_value, {_text(c, 'max')} AS max_value "
    f"FROM reviews" for c in _COLUMNS)
