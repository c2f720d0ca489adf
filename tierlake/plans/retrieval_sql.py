"""DuckDB statements of the retrieval jobs, used to check the Spark jobs."""

from tierlake.plans.silver_sql import SILVER_BUSINESSES_CTE, SILVER_REVIEWS_CTE

# Non-white-space characters (Unicode white space, as the Spark jobs use).
NON_WS = "[^\\s\\x{0b}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
TERM = "[\\p{L}\\p{N}]+"

DOCS_CTE = f"""
SELECT sr.review_id, sr.business_id, sr.user_id, sr.text, sb.city,
  regexp_extract_all(lower(sr.text), '{TERM}') AS terms
FROM ({SILVER_REVIEWS_CTE}) sr LEFT JOIN ({SILVER_BUSINESSES_CTE}) sb USING (business_id)
"""

QUESTIONS_CTE = f"""
SELECT question_id, text, CAST(vector AS DOUBLE[]) AS vector, business_id,
  lower(trim(city, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)))) AS city,
  list_distinct(regexp_extract_all(lower(text), '{TERM}')) AS qterms
FROM questions
"""

REVIEW_CHUNKS_SQL = f"""
WITH w AS (SELECT review_id, regexp_extract_all(text, '{NON_WS}') AS w FROM ({SILVER_REVIEWS_CTE})),
  c AS (SELECT review_id, w, CASE WHEN len(w) = 0 THEN 0
          ELSE 1 + CAST(ceil(greatest(len(w) - 128, 0) / 96) AS INTEGER) END AS n FROM w)
SELECT review_id, CAST(i AS INTEGER) AS chunk_index, CAST(96 * i AS INTEGER) AS start_word,
  CAST(len(w[96 * i + 1 : 96 * i + 128]) AS INTEGER) AS n_words,
  array_to_string(w[96 * i + 1 : 96 * i + 128], ' ') AS chunk_text
FROM (SELECT review_id, w, unnest(generate_series(0, n - 1)) AS i FROM c WHERE n > 0)
"""

REVIEW_HASH_EMBEDDINGS_SQL = f"""
WITH d AS (SELECT review_id, regexp_extract_all(lower(text), '{TERM}') AS terms FROM ({SILVER_REVIEWS_CTE})),
  h AS (SELECT review_id, ('0x' || substr(md5(t), 1, 8))::BIGINT AS h
        FROM (SELECT review_id, unnest(terms) AS t FROM d)),
  c AS (SELECT review_id, h % 64 AS pos, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS n
        FROM h GROUP BY ALL),
  v AS (SELECT review_id, list_transform(generate_series(0, 63),
          lambda i: coalesce(map_extract_value(m, i), 0)) AS counts
        FROM (SELECT review_id, map_from_entries(list(struct_pack(k := pos, v := n))) AS m FROM c GROUP BY ALL)),
  z AS (SELECT review_id, counts, sqrt(list_sum(list_transform(counts, lambda x: x * x))) AS norm FROM v)
SELECT d.review_id, CAST(len(d.terms) AS INTEGER) AS n_terms,
  CASE WHEN z.norm > 0 THEN CAST(list_transform(z.counts, lambda x: x / z.norm) AS FLOAT[]) END AS vector
FROM d LEFT JOIN z USING (review_id)
"""

EMBEDDING_REFRESH_SQL = f"""
WITH latest AS (SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC, useful DESC,
        text DESC NULLS LAST, user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
        date DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST) AS rn
      FROM reviews) WHERE rn = 1),
  cur AS (SELECT review_id, sha256(text) AS sha FROM latest
          WHERE review_id IN (SELECT review_id FROM ({SILVER_REVIEWS_CTE}))),
  st AS (SELECT review_id, text_sha256, vector IS NULL OR list_bool_and(list_transform(vector, lambda x: x = 0)) AS bad
         FROM review_vectors WHERE encoder = 'enc-v1')
SELECT coalesce(cur.review_id, st.review_id) AS review_id,
  CASE WHEN cur.review_id IS NULL THEN 'delete'
       WHEN st.review_id IS NULL OR st.bad OR st.text_sha256 <> cur.sha THEN 'embed' ELSE 'keep' END AS action,
  cur.sha AS text_sha256
FROM cur FULL OUTER JOIN st ON cur.review_id = st.review_id
"""

CANDIDATES_CTE = f"""
SELECT v.review_id, CAST(v.vector AS DOUBLE[]) AS vector, d.business_id, d.city
FROM review_vectors v JOIN ({DOCS_CTE}) d USING (review_id)
WHERE v.encoder = 'enc-v1' AND v.vector IS NOT NULL
  AND NOT list_bool_and(list_transform(v.vector, lambda x: x = 0))
"""

VECTOR_TOPK_SQL = f"""
WITH s AS (
  SELECT q.question_id, c.review_id, round(list_cosine_similarity(q.vector, c.vector), 6) AS score
  FROM ({QUESTIONS_CTE}) q JOIN ({CANDIDATES_CTE}) c
    ON (q.business_id IS NULL OR c.business_id = q.business_id) AND (q.city IS NULL OR c.city = q.city))
SELECT question_id, CAST(rank AS INTEGER) AS rank, review_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, review_id) AS rank FROM s)
WHERE rank <= 10
"""

KEYWORD_SEARCH_BM25_SQL = f"""
WITH d AS ({DOCS_CTE}),
  stats AS (SELECT count(*) AS n, avg(len(terms)) AS avgdl FROM d),
  q AS ({QUESTIONS_CTE}),
  qt AS (SELECT question_id, business_id, city, unnest(qterms) AS term FROM q),
  tf AS (SELECT review_id, business_id, city, len(terms) AS dl, term, count(*) AS tf
         FROM (SELECT review_id, business_id, city, terms, unnest(terms) AS term FROM d) GROUP BY ALL),
  df AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
  s AS (SELECT qt.question_id, tf.review_id,
          sum(ln(1 + (stats.n - df.df + 0.5) / (df.df + 0.5)) * tf.tf * 2.2
              / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / stats.avgdl))) AS score
        FROM qt JOIN tf ON qt.term = tf.term JOIN df ON df.term = qt.term, stats
        WHERE (qt.business_id IS NULL OR tf.business_id = qt.business_id)
          AND (qt.city IS NULL OR tf.city = qt.city)
        GROUP BY ALL)
SELECT question_id, CAST(rank AS INTEGER) AS rank, review_id, score FROM (
  SELECT question_id, review_id, round(score, 6) AS score,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, review_id) AS rank FROM s)
WHERE rank <= 10
"""

HYBRID_SEARCH_SQL = f"""
WITH k AS ({KEYWORD_SEARCH_BM25_SQL}), v AS ({VECTOR_TOPK_SQL}),
  u AS (SELECT coalesce(k.question_id, v.question_id) AS question_id,
          coalesce(k.review_id, v.review_id) AS review_id,
          coalesce(1.0 / (60 + k.rank), 0) + coalesce(1.0 / (60 + v.rank), 0) AS score,
          k.rank AS keyword_rank, v.rank AS vector_rank
        FROM k FULL OUTER JOIN v ON k.question_id = v.question_id AND k.review_id = v.review_id)
SELECT question_id, CAST(rank AS INTEGER) AS rank, review_id, score, keyword_rank, vector_rank FROM (
  SELECT question_id, review_id, round(score, 6) AS score, keyword_rank, vector_rank,
    row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, review_id) AS rank FROM u)
WHERE rank <= 10
"""

RERANK_CANDIDATES_SQL = f"""
WITH h AS ({HYBRID_SEARCH_SQL}), q AS ({QUESTIONS_CTE}), d AS ({DOCS_CTE}),
  s AS (SELECT h.question_id, h.review_id, h.rank AS hybrid_rank,
          CASE WHEN len(q.qterms) = 0 THEN 0.0
               ELSE len(list_intersect(q.qterms, d.terms)) / len(q.qterms) END AS score
        FROM h JOIN q USING (question_id) JOIN d USING (review_id))
SELECT question_id, CAST(rank AS INTEGER) AS rank, review_id, score, hybrid_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, hybrid_rank) AS rank FROM s)
WHERE rank <= 5
"""

PROMPT_ASSEMBLY_SQL = f"""
WITH r AS ({RERANK_CANDIDATES_SQL}), d AS ({DOCS_CTE}),
  p AS (SELECT r.question_id, r.rank, r.review_id, d.text,
          len(regexp_extract_all(d.text, '{NON_WS}')) AS n FROM r JOIN d USING (review_id)),
  c AS (SELECT *, sum(n) OVER (PARTITION BY question_id ORDER BY rank) AS run FROM p),
  g AS (SELECT question_id,
          string_agg(printf('\n[%d] (%s) %s', rank, review_id, text), '' ORDER BY rank) AS body,
          list(review_id ORDER BY rank) AS ids, sum(n) AS n
        FROM c WHERE run <= 300 GROUP BY question_id)
SELECT q.question_id, 'Question: ' || q.text || coalesce(g.body, '') AS prompt,
  coalesce(g.ids, []::VARCHAR[]) AS source_ids, CAST(coalesce(g.n, 0) AS INTEGER) AS n_words
FROM questions q LEFT JOIN g USING (question_id)
"""

RETRIEVAL_EVALUATION_SQL = f"""
WITH g AS (SELECT question_id, review_id, grade AS gain FROM relevance_labels
           WHERE grade > 0 AND question_id IN (SELECT question_id FROM questions)),
  i AS (SELECT question_id, count(*) AS wanted, sum(CASE WHEN n <= 5 THEN gain / log2(n + 1) END) AS ideal FROM (
          SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY gain DESC) AS n FROM g) GROUP BY question_id),
  r AS (SELECT 'keyword' AS method, question_id, rank, review_id FROM ({KEYWORD_SEARCH_BM25_SQL})
        UNION ALL SELECT 'vector', question_id, rank, review_id FROM ({VECTOR_TOPK_SQL})
        UNION ALL SELECT 'hybrid', question_id, rank, review_id FROM ({HYBRID_SEARCH_SQL})
        UNION ALL SELECT 'reranked', question_id, rank, review_id FROM ({RERANK_CANDIDATES_SQL})),
  m AS (SELECT unnest(['keyword', 'vector', 'hybrid', 'reranked']) AS method),
  s AS (SELECT m.method, i.question_id, wanted, ideal, count(g.gain) AS hits, min(CASE WHEN g.gain > 0 THEN rank END) AS best,
          sum(g.gain / log2(rank + 1)) AS dcg
        FROM m CROSS JOIN i LEFT JOIN r ON r.method = m.method AND r.question_id = i.question_id AND rank <= 5
        LEFT JOIN g ON g.question_id = r.question_id AND g.review_id = r.review_id GROUP BY ALL)
SELECT m.method, count(question_id), avg(hits / wanted), avg(CASE WHEN question_id IS NOT NULL THEN coalesce(1 / best, 0) END),
  avg(CASE WHEN question_id IS NOT NULL THEN coalesce(dcg / ideal, 0) END)
FROM m LEFT JOIN s USING (method) GROUP BY m.method
"""
