-- Log-scale statistics of distinct products per transaction.
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines,
         count(DISTINCT product_id) AS uniq_prod_by_trunc,
         count(DISTINCT CASE WHEN recent THEN product_id END) AS last_uniq_prod_by_trunc
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups,
         avg(uniq_prod_by_trunc) AS uniq_prod_by_trunc__mean,
         max(uniq_prod_by_trunc) AS uniq_prod_by_trunc__max,
         min(uniq_prod_by_trunc) AS uniq_prod_by_trunc__min,
         stddev_samp(uniq_prod_by_trunc) AS uniq_prod_by_trunc__std,
         avg(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__mean,
         max(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__max,
         min(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_uniq_prod_by_trunc END) AS last_uniq_prod_by_trunc__std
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
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__mean, 6) > 0 THEN ln(round(uniq_prod_by_trunc__mean, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__max, 6) > 0 THEN ln(round(uniq_prod_by_trunc__max, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_max,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__min, 6) > 0 THEN ln(round(uniq_prod_by_trunc__min, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_min,
       CASE WHEN groups > 0 THEN CAST(trunc(CASE WHEN round(uniq_prod_by_trunc__std, 6) > 0 THEN ln(round(uniq_prod_by_trunc__std, 6)) ELSE 0 END) AS BIGINT) END AS uniq_prod_by_trunc_std,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__mean, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__max, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__max, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_max,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__min, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__min, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_min,
       CASE WHEN last_groups > 0 THEN CAST(trunc(CASE WHEN round(last_uniq_prod_by_trunc__std, 6) > 0 THEN ln(round(last_uniq_prod_by_trunc__std, 6)) ELSE 0 END) AS BIGINT) END AS last_uniq_prod_by_trunc_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id);
