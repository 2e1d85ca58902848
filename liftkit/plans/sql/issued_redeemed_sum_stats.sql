-- Log-scale statistics of per-transaction mean line amounts.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         avg(trn_sum_from_iss) AS trn_sum_from_iss,
         avg(CASE WHEN recent THEN trn_sum_from_iss END) AS last_trn_sum_from_iss,
         avg(trn_sum_from_red) AS trn_sum_from_red,
         avg(CASE WHEN recent THEN trn_sum_from_red END) AS last_trn_sum_from_red
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(trn_sum_from_iss) AS trn_sum_from_iss__mean,
         max(trn_sum_from_iss) AS trn_sum_from_iss__max,
         min(trn_sum_from_iss) AS trn_sum_from_iss__min,
         stddev_samp(trn_sum_from_iss) AS trn_sum_from_iss__std,
         avg(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__mean,
         max(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__max,
         min(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_iss END) AS last_trn_sum_from_iss__std,
         avg(trn_sum_from_red) AS trn_sum_from_red__mean,
         max(trn_sum_from_red) AS trn_sum_from_red__max,
         min(trn_sum_from_red) AS trn_sum_from_red__min,
         stddev_samp(trn_sum_from_red) AS trn_sum_from_red__std,
         avg(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__mean,
         max(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__max,
         min(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_trn_sum_from_red END) AS last_trn_sum_from_red__std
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
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__mean, 6) > 0 THEN ln(round(trn_sum_from_iss__mean, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__max, 6) > 0 THEN ln(round(trn_sum_from_iss__max, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__min, 6) > 0 THEN ln(round(trn_sum_from_iss__min, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_iss__std, 6) > 0 THEN ln(round(trn_sum_from_iss__std, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_iss_std,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__mean, 6) > 0 THEN ln(round(trn_sum_from_red__mean, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__max, 6) > 0 THEN ln(round(trn_sum_from_red__max, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__min, 6) > 0 THEN ln(round(trn_sum_from_red__min, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(trn_sum_from_red__std, 6) > 0 THEN ln(round(trn_sum_from_red__std, 6)) ELSE 0 END) AS BIGINT) END AS trn_sum_from_red_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__mean, 6) > 0 THEN ln(round(last_trn_sum_from_iss__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__max, 6) > 0 THEN ln(round(last_trn_sum_from_iss__max, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__min, 6) > 0 THEN ln(round(last_trn_sum_from_iss__min, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_iss__std, 6) > 0 THEN ln(round(last_trn_sum_from_iss__std, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_iss_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__mean, 6) > 0 THEN ln(round(last_trn_sum_from_red__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__max, 6) > 0 THEN ln(round(last_trn_sum_from_red__max, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__min, 6) > 0 THEN ln(round(last_trn_sum_from_red__min, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_trn_sum_from_red__std, 6) > 0 THEN ln(round(last_trn_sum_from_red__std, 6)) ELSE 0 END) AS BIGINT) END AS last_trn_sum_from_red_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id);
