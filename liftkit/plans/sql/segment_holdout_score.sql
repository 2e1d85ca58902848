-- Hold-out uplift at 30% of the per-gender baseline learned on the learn part;
-- a NULL score ranks after all others.
WITH hashed AS (
  SELECT t.client_id, t.treatment_flg, t.target, c.gender AS segment,
         CAST(concat('0x', substr(md5(concat('123:', t.client_id)), 1, 8)) AS BIGINT) AS h
  FROM uplift_train AS t LEFT JOIN loyalty_clients AS c USING (client_id)
),
split AS (
  SELECT *,
         CASE WHEN row_number() OVER (ORDER BY h, client_id) <= ceil(CAST(0.3 AS DOUBLE) * count(*) OVER ())
              THEN 'valid' ELSE 'learn' END AS part
  FROM hashed
),
rates AS (
  SELECT segment,
         avg(target) FILTER (WHERE treatment_flg = 1) AS treated_rate,
         avg(target) FILTER (WHERE treatment_flg = 0) AS control_rate
  FROM split WHERE part = 'learn'
  GROUP BY segment
),
valid AS (
  SELECT s.client_id, s.treatment_flg, s.target, r.treated_rate - r.control_rate AS score
  FROM split AS s LEFT JOIN rates AS r ON s.segment IS NOT DISTINCT FROM r.segment
  WHERE s.part = 'valid'
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY treatment_flg ORDER BY score DESC NULLS LAST, client_id) AS arm_rank,
         count(*) OVER (PARTITION BY treatment_flg) AS arm_size
  FROM valid WHERE treatment_flg IN (0, 1)
)
SELECT (SELECT count(*) FROM valid) AS valid_rows,
       avg(target) FILTER (WHERE treatment_flg = 1 AND arm_rank <= floor(arm_size * CAST(0.3 AS DOUBLE)))
       - avg(target) FILTER (WHERE treatment_flg = 0 AND arm_rank <= floor(arm_size * CAST(0.3 AS DOUBLE))) AS uplift_at_30
FROM ranked;
