-- Statistics of the per-transaction mean points spent.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         avg(regular_points_spent) AS reg_spent,
         avg(CASE WHEN recent THEN regular_points_spent END) AS last_reg_spent,
         avg(express_points_spent) AS exp_spent,
         avg(CASE WHEN recent THEN express_points_spent END) AS last_exp_spent
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(reg_spent) AS reg_spent__mean,
         max(reg_spent) AS reg_spent__max,
         min(reg_spent) AS reg_spent__min,
         stddev_samp(reg_spent) AS reg_spent__std,
         avg(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__mean,
         max(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__max,
         min(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_reg_spent END) AS last_reg_spent__std,
         avg(exp_spent) AS exp_spent__mean,
         max(exp_spent) AS exp_spent__max,
         min(exp_spent) AS exp_spent__min,
         stddev_samp(exp_spent) AS exp_spent__std,
         avg(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__mean,
         max(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__max,
         min(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_exp_spent END) AS last_exp_spent__std
  FROM txn
  WHERE transaction_id IS NOT NULL
  GROUP BY client_id
),
counts AS (
  SELECT client_id,
         count(*) AS count_all_purschases,
         count(*) FILTER (WHERE recent) AS last_count_all_purschases,
         count(DISTINCT store_id) AS stores,
         count(DISTINCT CASE WHEN recent THEN store_id END) AS last_stores
  FROM lines
  GROUP BY client_id
)
SELECT c.client_id,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__mean, 6), 0)) AS BIGINT) END AS reg_spent,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__max, 6), 0)) AS BIGINT) END AS reg_spent_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__min, 6), 0)) AS BIGINT) END AS reg_spent_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_spent__std, 6), 0)) AS BIGINT) END AS reg_spent_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__mean, 6), 0)) AS BIGINT) END AS exp_spent,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__max, 6), 0)) AS BIGINT) END AS exp_spent_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__min, 6), 0)) AS BIGINT) END AS exp_spent_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_spent__std, 6), 0)) AS BIGINT) END AS exp_spent_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__mean, 6), 0)) AS BIGINT) END AS last_reg_spent,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__max, 6), 0)) AS BIGINT) END AS last_reg_spent_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__min, 6), 0)) AS BIGINT) END AS last_reg_spent_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_spent__std, 6), 0)) AS BIGINT) END AS last_reg_spent_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__mean, 6), 0)) AS BIGINT) END AS last_exp_spent,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__max, 6), 0)) AS BIGINT) END AS last_exp_spent_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__min, 6), 0)) AS BIGINT) END AS last_exp_spent_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_spent__std, 6), 0)) AS BIGINT) END AS last_exp_spent_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id);
