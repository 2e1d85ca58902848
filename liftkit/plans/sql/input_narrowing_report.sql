-- Range of every numeric input column and the narrowest type holding it
-- (strict bounds), with bytes at the current and at the narrow width.
SELECT 'loyalty_clients' AS table_name, 'age' AS column_name,
       CAST(min(age) AS DOUBLE) AS min_value, CAST(max(age) AS DOUBLE) AS max_value,
       CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(age) IS NULL THEN 'long' WHEN min(age) > -128 AND max(age) < 127 THEN 'byte' WHEN min(age) > -32768 AND max(age) < 32767 THEN 'short' WHEN min(age) > -2147483648 AND max(age) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM loyalty_clients
UNION ALL
SELECT 'purchases' AS table_name, 'regular_points_received' AS column_name,
       CAST(min(regular_points_received) AS DOUBLE) AS min_value, CAST(max(regular_points_received) AS DOUBLE) AS max_value,
       CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(regular_points_received) IS NULL THEN 'double' WHEN min(regular_points_received) > -3.4028235e38 AND max(regular_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'express_points_received' AS column_name,
       CAST(min(express_points_received) AS DOUBLE) AS min_value, CAST(max(express_points_received) AS DOUBLE) AS max_value,
       CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(express_points_received) IS NULL THEN 'double' WHEN min(express_points_received) > -3.4028235e38 AND max(express_points_received) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'regular_points_spent' AS column_name,
       CAST(min(regular_points_spent) AS DOUBLE) AS min_value, CAST(max(regular_points_spent) AS DOUBLE) AS max_value,
       CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(regular_points_spent) IS NULL THEN 'double' WHEN min(regular_points_spent) > -3.4028235e38 AND max(regular_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'express_points_spent' AS column_name,
       CAST(min(express_points_spent) AS DOUBLE) AS min_value, CAST(max(express_points_spent) AS DOUBLE) AS max_value,
       CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(express_points_spent) IS NULL THEN 'double' WHEN min(express_points_spent) > -3.4028235e38 AND max(express_points_spent) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'purchase_sum' AS column_name,
       CAST(min(purchase_sum) AS DOUBLE) AS min_value, CAST(max(purchase_sum) AS DOUBLE) AS max_value,
       CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(purchase_sum) IS NULL THEN 'double' WHEN min(purchase_sum) > -3.4028235e38 AND max(purchase_sum) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'product_quantity' AS column_name,
       CAST(min(product_quantity) AS DOUBLE) AS min_value, CAST(max(product_quantity) AS DOUBLE) AS max_value,
       CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(product_quantity) IS NULL THEN 'double' WHEN min(product_quantity) > -3.4028235e38 AND max(product_quantity) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'trn_sum_from_iss' AS column_name,
       CAST(min(trn_sum_from_iss) AS DOUBLE) AS min_value, CAST(max(trn_sum_from_iss) AS DOUBLE) AS max_value,
       CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(trn_sum_from_iss) IS NULL THEN 'double' WHEN min(trn_sum_from_iss) > -3.4028235e38 AND max(trn_sum_from_iss) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'purchases' AS table_name, 'trn_sum_from_red' AS column_name,
       CAST(min(trn_sum_from_red) AS DOUBLE) AS min_value, CAST(max(trn_sum_from_red) AS DOUBLE) AS max_value,
       CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(trn_sum_from_red) IS NULL THEN 'double' WHEN min(trn_sum_from_red) > -3.4028235e38 AND max(trn_sum_from_red) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM purchases
UNION ALL
SELECT 'products' AS table_name, 'segment_id' AS column_name,
       CAST(min(segment_id) AS DOUBLE) AS min_value, CAST(max(segment_id) AS DOUBLE) AS max_value,
       CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(segment_id) IS NULL THEN 'long' WHEN min(segment_id) > -128 AND max(segment_id) < 127 THEN 'byte' WHEN min(segment_id) > -32768 AND max(segment_id) < 32767 THEN 'short' WHEN min(segment_id) > -2147483648 AND max(segment_id) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM products
UNION ALL
SELECT 'products' AS table_name, 'netto' AS column_name,
       CAST(min(netto) AS DOUBLE) AS min_value, CAST(max(netto) AS DOUBLE) AS max_value,
       CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'byte' THEN 1 WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'short' THEN 2 WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'int' THEN 4 WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'long' THEN 8 WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'float' THEN 4 WHEN (CASE WHEN min(netto) IS NULL THEN 'double' WHEN min(netto) > -3.4028235e38 AND max(netto) < 3.4028235e38 THEN 'float' ELSE 'double' END) = 'double' THEN 8 END) AS bytes_after
FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_own_trademark' AS column_name,
       CAST(min(is_own_trademark) AS DOUBLE) AS min_value, CAST(max(is_own_trademark) AS DOUBLE) AS max_value,
       CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(is_own_trademark) IS NULL THEN 'long' WHEN min(is_own_trademark) > -128 AND max(is_own_trademark) < 127 THEN 'byte' WHEN min(is_own_trademark) > -32768 AND max(is_own_trademark) < 32767 THEN 'short' WHEN min(is_own_trademark) > -2147483648 AND max(is_own_trademark) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM products
UNION ALL
SELECT 'products' AS table_name, 'is_alcohol' AS column_name,
       CAST(min(is_alcohol) AS DOUBLE) AS min_value, CAST(max(is_alcohol) AS DOUBLE) AS max_value,
       CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(is_alcohol) IS NULL THEN 'long' WHEN min(is_alcohol) > -128 AND max(is_alcohol) < 127 THEN 'byte' WHEN min(is_alcohol) > -32768 AND max(is_alcohol) < 32767 THEN 'short' WHEN min(is_alcohol) > -2147483648 AND max(is_alcohol) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM products
UNION ALL
SELECT 'uplift_train' AS table_name, 'treatment_flg' AS column_name,
       CAST(min(treatment_flg) AS DOUBLE) AS min_value, CAST(max(treatment_flg) AS DOUBLE) AS max_value,
       CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(treatment_flg) IS NULL THEN 'long' WHEN min(treatment_flg) > -128 AND max(treatment_flg) < 127 THEN 'byte' WHEN min(treatment_flg) > -32768 AND max(treatment_flg) < 32767 THEN 'short' WHEN min(treatment_flg) > -2147483648 AND max(treatment_flg) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM uplift_train
UNION ALL
SELECT 'uplift_train' AS table_name, 'target' AS column_name,
       CAST(min(target) AS DOUBLE) AS min_value, CAST(max(target) AS DOUBLE) AS max_value,
       CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END AS narrow_type,
       count(*) * 8 AS bytes_before,
       count(*) * (CASE WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'byte' THEN 1 WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'short' THEN 2 WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'int' THEN 4 WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'long' THEN 8 WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'float' THEN 4 WHEN (CASE WHEN min(target) IS NULL THEN 'long' WHEN min(target) > -128 AND max(target) < 127 THEN 'byte' WHEN min(target) > -32768 AND max(target) < 32767 THEN 'short' WHEN min(target) > -2147483648 AND max(target) < 2147483647 THEN 'int' ELSE 'long' END) = 'double' THEN 8 END) AS bytes_after
FROM uplift_train;
