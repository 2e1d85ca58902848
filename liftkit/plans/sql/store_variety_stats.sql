-- Log-scale statistics of distinct products per (client, store).
-- Reference for the Spark job of the same name, over views named after the input tables.
WITH lines AS (
  SELECT *, coalesce(transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00', false) AS recent
  FROM purchases
),
txn AS (
  SELECT client_id, transaction_id,
         count(*) AS lines,
         count(*) FILTER (WHERE recent) AS recent_lines
  FROM lines
  GROUP BY client_id, transaction_id
),
tstats AS (
  SELECT client_id,
         count(*) AS groups,
         count(*) FILTER (WHERE recent_lines > 0) AS last_groups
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
),
shop AS (
  SELECT client_id, store_id,
         count(DISTINCT product_id) AS product_uni,
         count(DISTINCT CASE WHEN recent THEN product_id END) AS last_product_uni,
         count(*) FILTER (WHERE recent) AS recent_lines
  FROM lines
  WHERE store_id IS NOT NULL
  GROUP BY client_id, store_id
),
sstats AS (
  SELECT client_id,
         count(*) AS shops,
         count(*) FILTER (WHERE recent_lines > 0) AS last_shops,
         avg(product_uni) AS product_uni__mean,
         max(product_uni) AS product_uni__max,
         min(product_uni) AS product_uni__min,
         stddev_samp(product_uni) AS product_uni__std,
         avg(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__mean,
         max(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__max,
         min(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__min,
         stddev_samp(CASE WHEN recent_lines > 0 THEN last_product_uni END) AS last_product_uni__std
  FROM shop
  GROUP BY client_id
)
SELECT c.client_id,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__mean, 6) > 0 THEN ln(round(product_uni__mean, 6)) ELSE 0 END) AS BIGINT) END AS product_uni,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__max, 6) > 0 THEN ln(round(product_uni__max, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_max,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__min, 6) > 0 THEN ln(round(product_uni__min, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_min,
       CASE WHEN shops > 0 THEN CAST(trunc(CASE WHEN round(product_uni__std, 6) > 0 THEN ln(round(product_uni__std, 6)) ELSE 0 END) AS BIGINT) END AS product_uni_std,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__mean, 6) > 0 THEN ln(round(last_product_uni__mean, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__max, 6) > 0 THEN ln(round(last_product_uni__max, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_max,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__min, 6) > 0 THEN ln(round(last_product_uni__min, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_min,
       CASE WHEN last_shops > 0 THEN CAST(trunc(CASE WHEN round(last_product_uni__std, 6) > 0 THEN ln(round(last_product_uni__std, 6)) ELSE 0 END) AS BIGINT) END AS last_product_uni_std
FROM loyalty_clients AS c
LEFT JOIN counts USING (client_id)
LEFT JOIN tstats USING (client_id)
LEFT JOIN sstats USING (client_id);
