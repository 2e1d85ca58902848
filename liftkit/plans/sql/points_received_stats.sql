-- Statistics of the per-transaction mean points received.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         avg(regular_points_received) AS reg_rec,
         avg(CASE WHEN recent THEN regular_points_received END) AS last_reg_rec,
         avg(express_points_received) AS exp_rec,
         avg(CASE WHEN recent THEN express_points_received END) AS last_exp_rec
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(reg_rec) AS reg_rec__mean,
         max(reg_rec) AS reg_rec__max,
         min(reg_rec) AS reg_rec__min,
         stddev_samp(reg_rec) AS reg_rec__std,
         avg(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__mean,
         max(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__max,
         min(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_reg_rec END) AS last_reg_rec__std,
         avg(exp_rec) AS exp_rec__mean,
         max(exp_rec) AS exp_rec__max,
         min(exp_rec) AS exp_rec__min,
         stddev_samp(exp_rec) AS exp_rec__std,
         avg(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__mean,
         max(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__max,
         min(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_exp_rec END) AS last_exp_rec__std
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
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__mean, 6), 0)) AS BIGINT) END AS reg_rec,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__max, 6), 0)) AS BIGINT) END AS reg_rec_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__min, 6), 0)) AS BIGINT) END AS reg_rec_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(reg_rec__std, 6), 0)) AS BIGINT) END AS reg_rec_std,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__mean, 6), 0)) AS BIGINT) END AS exp_rec,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__max, 6), 0)) AS BIGINT) END AS exp_rec_max,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__min, 6), 0)) AS BIGINT) END AS exp_rec_min,
       CASE WHEN groups > 0 THEN CAST(trunc(coalesce(round(exp_rec__std, 6), 0)) AS BIGINT) END AS exp_rec_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__mean, 6), 0)) AS BIGINT) END AS last_reg_rec,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__max, 6), 0)) AS BIGINT) END AS last_reg_rec_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__min, 6), 0)) AS BIGINT) END AS last_reg_rec_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_reg_rec__std, 6), 0)) AS BIGINT) END AS last_reg_rec_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__mean, 6), 0)) AS BIGINT) END AS last_exp_rec,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__max, 6), 0)) AS BIGINT) END AS last_exp_rec_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__min, 6), 0)) AS BIGINT) END AS last_exp_rec_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(coalesce(round(last_exp_rec__std, 6), 0)) AS BIGINT) END AS last_exp_rec_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id);
