"""DuckDB statements of the training-data jobs, used to check the Spark jobs."""

from tierlake.plans.silver_sql import SILVER_REVIEWS_CTE

REVIEW_TRAINING_SPLIT_SQL = f"""
WITH s AS (SELECT review_id, CAST(stars IN (4, 5) AS INTEGER) AS label,
             CAST(('0x' || substr(md5('split-v1' || lower(trim(text, (' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))))), 1, 8))::BIGINT % 100
                  AS INTEGER) AS bucket
           FROM ({SILVER_REVIEWS_CTE}))
SELECT review_id, label, bucket,
  CASE WHEN bucket < 80 THEN 'train' WHEN bucket < 90 THEN 'validation' ELSE 'test' END AS split
FROM s
"""

FINETUNE_EXAMPLES_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY conv_id
             ORDER BY turn, role NULLS FIRST, text NULLS FIRST) AS k FROM conversations),
  c AS (SELECT *, list_sort(list(CASE WHEN turn IS NOT NULL THEN struct_pack(o := turn, k := k, role := role, text := text) END) OVER (
             PARTITION BY conv_id ORDER BY turn RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS ctx
           FROM r)
SELECT conv_id, turn,
  CASE WHEN turn IS NULL THEN [] ELSE coalesce(list_transform(list_filter(ctx, lambda x: x IS NOT NULL),
    lambda x: struct_pack(role := x.role, text := x.text)), []) END AS context,
  text AS response
FROM c WHERE role = 'assistant'
"""
