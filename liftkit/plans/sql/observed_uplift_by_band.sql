-- Observed uplift per ten-year age band (10-99, else NULL) and recent-activity
-- band ('none', 'low' 1-9 lines, 'high' 10+ lines at or after the cutoff).
WITH recent AS (
  SELECT client_id, count(*) AS n
  FROM purchases
  WHERE transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00'
  GROUP BY client_id
),
labelled AS (
  SELECT t.treatment_flg, t.target,
         CASE WHEN c.age >= 10 AND c.age < 100 THEN CAST(floor(c.age / 10) * 10 AS BIGINT) END AS age_band,
         CASE WHEN coalesce(r.n, 0) = 0 THEN 'none' WHEN r.n < 10 THEN 'low' ELSE 'high' END AS activity
  FROM uplift_train AS t
  LEFT JOIN loyalty_clients AS c USING (client_id)
  LEFT JOIN recent AS r ON r.client_id = c.client_id
)
SELECT age_band, activity,
       count(*) FILTER (WHERE treatment_flg = 1) AS treated_clients,
       count(*) FILTER (WHERE treatment_flg = 0) AS control_clients,
       avg(target) FILTER (WHERE treatment_flg = 1) AS treated_rate,
       avg(target) FILTER (WHERE treatment_flg = 0) AS control_rate,
       avg(target) FILTER (WHERE treatment_flg = 1) - avg(target) FILTER (WHERE treatment_flg = 0) AS uplift
FROM labelled
GROUP BY age_band, activity;
