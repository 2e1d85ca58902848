-- Log-scale statistics of each client's per-transaction mean purchase_sum.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         avg(purchase_sum) AS purch_sum,
         avg(CASE WHEN recent THEN purchase_sum END) AS last_purch_sum
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(purch_sum) AS purch_sum__mean,
         max(purch_sum) AS purch_sum__max,
         min(purch_sum) AS purch_sum__min,
         stddev_samp(purch_sum) AS purch_sum__std,
         avg(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__mean,
         max(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__max,
         min(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_purch_sum END) AS last_purch_sum__std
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
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__mean, 6) > 0 THEN ln(round(purch_sum__mean, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__max, 6) > 0 THEN ln(round(purch_sum__max, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__min, 6) > 0 THEN ln(round(purch_sum__min, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(purch_sum__std, 6) > 0 THEN ln(round(purch_sum__std, 6)) ELSE 0 END) AS BIGINT) END AS purch_sum_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__mean, 6) > 0 THEN ln(round(last_purch_sum__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__max, 6) > 0 THEN ln(round(last_purch_sum__max, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__min, 6) > 0 THEN ln(round(last_purch_sum__min, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_purch_sum__std, 6) > 0 THEN ln(round(last_purch_sum__std, 6)) ELSE 0 END) AS BIGINT) END AS last_purch_sum_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id);
