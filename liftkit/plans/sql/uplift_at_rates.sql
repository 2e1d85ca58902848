-- Uplift at rates 0.1 .. 1.0: mean target of each arm's top floor(n_arm * rate)
-- clients by age (missing as 0, ties by client_id), treated minus control.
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
rates AS (
  SELECT CAST(i AS DOUBLE) / 10 AS rate FROM range(1, 11) AS g(i)
),
per_arm AS (
  SELECT rates.rate, ranked.treatment_flg,
         count(*) FILTER (WHERE arm_rank <= floor(arm_size * rates.rate)) AS taken,
         avg(target) FILTER (WHERE arm_rank <= floor(arm_size * rates.rate)) AS response
  FROM rates CROSS JOIN ranked
  GROUP BY rates.rate, ranked.treatment_flg
)
SELECT rates.rate,
       coalesce(max(taken) FILTER (WHERE treatment_flg = 1), 0) AS treated_taken,
       coalesce(max(taken) FILTER (WHERE treatment_flg = 0), 0) AS control_taken,
       max(response) FILTER (WHERE treatment_flg = 1) - max(response) FILTER (WHERE treatment_flg = 0) AS uplift
FROM rates LEFT JOIN per_arm USING (rate)
GROUP BY rates.rate;
