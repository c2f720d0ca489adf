"""DuckDB statements of the silver tables, used to check the Spark jobs.

Each constant is a complete query over the exported tables registered as
views under their own names.  The ``*_CTE`` fragments are shared bodies.
"""

# Whitespace removed around free text: space, tab, carriage return, line feed.
EDGE_WS = "(' ' || chr(9) || chr(13) || chr(10))"



EXPORT_TS = ("CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
             "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END")


def export_ts(c: str) -> str:
    return EXPORT_TS.format(c=c)


LATEST_REVIEWS_CTE = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id
      ORDER BY ingested_at DESC, useful DESC, text DESC NULLS LAST, user_id DESC NULLS LAST,
        business_id DESC NULLS LAST, stars DESC NULLS LAST, date DESC NULLS LAST,
        funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn
  FROM reviews) WHERE rn = 1
"""

REVIEW_CHECKS_CTE = f"""
SELECT *,
  user_id IS NOT NULL AS ok_user,
  coalesce(stars IN (1, 2, 3, 4, 5), false) AS ok_stars,
  {export_ts('date')} IS NOT NULL AS ok_date,
  text IS NOT NULL AND trim(text, {EDGE_WS}) <> '' AS ok_text
FROM ({LATEST_REVIEWS_CTE})
"""

SILVER_REVIEWS_CTE = f"""
SELECT review_id, user_id, business_id, CAST(stars AS INTEGER) AS stars,
  CASE WHEN useful >= 0 THEN useful END AS useful,
  CASE WHEN funny >= 0 THEN funny END AS funny,
  CASE WHEN cool >= 0 THEN cool END AS cool,
  trim(text, {EDGE_WS}) AS text,
  {export_ts('date')} AS review_ts,
  CAST({export_ts('date')} AS DATE) AS review_date,
  ingested_at
FROM ({REVIEW_CHECKS_CTE})
WHERE ok_user AND ok_stars AND ok_date AND ok_text
"""

SILVER_BUSINESSES_CTE = """
SELECT business_id,
  trim(name, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS name,
  lower(trim(city, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS city,
  state,
  nullif(trim(address, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '') AS address,
  nullif(trim(postal_code, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '') AS postal_code,
  CASE WHEN latitude = 0.0 AND longitude = 0.0 THEN NULL ELSE latitude END AS latitude,
  CASE WHEN latitude = 0.0 AND longitude = 0.0 THEN NULL ELSE longitude END AS longitude,
  stars, review_count, is_open = 1 AS is_open,
  coalesce(list_filter(parts, lambda x, i: x <> '' AND list_position(parts, x) = i),
           []::VARCHAR[]) AS categories,
  attributes, updated_at
FROM (SELECT *, list_transform(string_split(categories, ','),
        lambda x: trim(x, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS parts FROM businesses)
"""

REVIEWS_TO_SILVER_SQL = SILVER_REVIEWS_CTE

REVIEW_REJECTS_SQL = f"""
SELECT review_id, user_id, business_id, stars, date, text, ingested_at,
  list_filter([CASE WHEN NOT ok_user THEN 'user_id_required' END,
               CASE WHEN NOT ok_stars THEN 'stars_invalid' END,
               CASE WHEN NOT ok_date THEN 'date_invalid' END,
               CASE WHEN NOT ok_text THEN 'text_required' END], lambda x: x IS NOT NULL) AS errors
FROM ({REVIEW_CHECKS_CTE})
WHERE NOT (ok_user AND ok_stars AND ok_date AND ok_text)
"""

REVIEW_EXPORT_TO_BRONZE_SQL = "SELECT *, CAST(ingested_at AS DATE) AS ingest_date FROM reviews"

BUSINESSES_TO_SILVER_SQL = SILVER_BUSINESSES_CTE

TIPS_TO_SILVER_SQL = f"""
SELECT user_id, business_id, trim(text, {EDGE_WS}) AS text,
  {export_ts('date')} AS tip_ts, CAST({export_ts('date')} AS DATE) AS tip_date, compliment_count
FROM (SELECT DISTINCT * FROM tips)
WHERE user_id IS NOT NULL AND {export_ts('date')} IS NOT NULL
"""

SILVER_CHECKINS_CTE = f"""
SELECT DISTINCT business_id, {export_ts('e')} AS checkin_ts, CAST({export_ts('e')} AS DATE) AS checkin_date
FROM (SELECT business_id, regexp_replace(unnest(string_split(date, ',')), '^\\s+|\\s+$', '', 'g') AS e
      FROM checkins)
WHERE {export_ts('e')} IS NOT NULL
"""

CHECKINS_TO_SILVER_SQL = SILVER_CHECKINS_CTE

SILVER_REVIEWERS_CTE = f"""
SELECT user_id,
  nullif(trim(name, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))), '') AS name,
  {export_ts('member_since')} AS member_since,
  review_count, average_stars, useful, funny, cool, fans,
  coalesce(list_sort(list_distinct(list_transform(
    list_filter(string_split(
      regexp_replace(regexp_replace(
        ',' || array_to_string(list_transform(string_split(elite, ','),
                 lambda x: trim(x, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))), ',') || ',',
        ',20,20,', ',2020,', 'g'), ',20,20,', ',2020,', 'g'), ','),
      lambda x: regexp_full_match(x, '\\d{{4}}')),
    lambda x: CAST(x AS INTEGER)))), []::INTEGER[]) AS elite_years,
  CAST(len(list_distinct(list_filter(coalesce(friends, []::VARCHAR[]),
       lambda x: x <> '' AND x <> user_id))) AS INTEGER) AS friend_count
FROM reviewers
"""

REVIEWERS_TO_SILVER_SQL = SILVER_REVIEWERS_CTE
