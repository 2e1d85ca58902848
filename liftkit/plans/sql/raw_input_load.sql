-- Rows read, loaded and quarantined per input under the load rules: keyed
-- tables reject a missing or repeated key, labels must be 0 or 1, purchase
-- lines need a client, a transaction and a time.  (Parquet inputs already
-- carry the declared types, so no value fails its cast.)
WITH rejected AS (
  SELECT 'loyalty_clients' AS table_name, count(*) AS n FROM loyalty_clients
  WHERE client_id IS NULL
     OR client_id IN (SELECT client_id FROM loyalty_clients GROUP BY client_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'purchases', count(*) FROM purchases
  WHERE client_id IS NULL OR transaction_id IS NULL OR transaction_datetime IS NULL
  UNION ALL
  SELECT 'products', count(*) FROM products
  WHERE product_id IS NULL
     OR product_id IN (SELECT product_id FROM products GROUP BY product_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'uplift_train', count(*) FROM uplift_train
  WHERE client_id IS NULL
     OR client_id IN (SELECT client_id FROM uplift_train GROUP BY client_id HAVING count(*) > 1)
     OR treatment_flg IS NULL OR target IS NULL
     OR treatment_flg NOT IN (0, 1) OR target NOT IN (0, 1)
  UNION ALL
  SELECT 'uplift_test', count(*) FROM uplift_test
  WHERE client_id IS NULL
     OR client_id IN (SELECT client_id FROM uplift_test GROUP BY client_id HAVING count(*) > 1)
),
read AS (
  SELECT 'loyalty_clients' AS table_name, count(*) AS n FROM loyalty_clients
  UNION ALL SELECT 'purchases', count(*) FROM purchases
  UNION ALL SELECT 'products', count(*) FROM products
  UNION ALL SELECT 'uplift_train', count(*) FROM uplift_train
  UNION ALL SELECT 'uplift_test', count(*) FROM uplift_test
)
SELECT read.table_name, read.n AS rows_read, read.n - rejected.n AS rows_loaded, rejected.n AS rows_quarantined
FROM read JOIN rejected USING (table_name);
