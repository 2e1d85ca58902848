-- Uplift at 30%: mean target of each arm's top floor(n_arm * 0.3) clients by
-- age (missing as 0, ties by client_id), treated minus control.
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
),
top AS (
  SELECT * FROM ranked WHERE arm_rank <= floor(arm_size * CAST(0.3 AS DOUBLE))
)
SELECT count(*) FILTER (WHERE treatment_flg = 1) AS treated_taken,
       count(*) FILTER (WHERE treatment_flg = 0) AS control_taken,
       avg(target) FILTER (WHERE treatment_flg = 1) AS treated_response,
       avg(target) FILTER (WHERE treatment_flg = 0) AS control_response,
       avg(target) FILTER (WHERE treatment_flg = 1) - avg(target) FILTER (WHERE treatment_flg = 0) AS uplift
FROM top;
