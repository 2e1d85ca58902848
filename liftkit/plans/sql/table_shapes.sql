-- Row and stored column counts of each input table.
SELECT 'loyalty_clients' AS table_name, count(*) AS rows, CAST(5 AS INTEGER) AS columns FROM loyalty_clients
UNION ALL SELECT 'purchases', count(*), 13 FROM purchases
UNION ALL SELECT 'products', count(*), 11 FROM products
UNION ALL SELECT 'uplift_train', count(*), 3 FROM uplift_train
UNION ALL SELECT 'uplift_test', count(*), 1 FROM uplift_test;
