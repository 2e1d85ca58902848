-- One row per (client, transaction) over all lines.
SELECT client_id, transaction_id, count(*) AS lines, min(transaction_datetime) AS first_datetime,
       avg(purchase_sum) AS purchase_sum,
       avg(regular_points_received) AS regular_points_received,
       avg(express_points_received) AS express_points_received,
       avg(regular_points_spent) AS regular_points_spent,
       avg(express_points_spent) AS express_points_spent,
       avg(trn_sum_from_iss) AS trn_sum_from_iss,
       avg(trn_sum_from_red) AS trn_sum_from_red,
       coalesce(sum(product_quantity), 0) AS product_quantity,
       count(DISTINCT product_id) AS distinct_products
FROM purchases
GROUP BY client_id, transaction_id;
