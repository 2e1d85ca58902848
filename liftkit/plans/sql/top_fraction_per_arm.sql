-- The first floor(n_arm * 0.3) labelled clients of each arm by age (missing as 0),
-- ties by client_id.
WITH scored AS (
  SELECT t.client_id, t.treatment_flg, t.target, coalesce(c.age, 0) AS score
  FROM uplift_train AS t LEFT JOIN loyalty_clients AS c USING (client_id)
  WHERE t.treatment_flg IN (0, 1)
),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY treatment_flg ORDER BY score DESC NULLS LAST, client_id) AS arm_rank,
         count(*) OVER (PARTITION BY treatment_flg) AS arm_size
  FROM scored
)
SELECT client_id, treatment_flg, score, arm_rank
FROM ranked
WHERE arm_rank <= floor(arm_size * CAST(0.3 AS DOUBLE));
