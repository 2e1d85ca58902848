-- Transactions whose lines disagree on a value meant to be constant.
SELECT transaction_id, count(*) AS lines,
       count(DISTINCT client_id) AS client_ids,
       count(DISTINCT store_id) AS store_ids,
       count(DISTINCT purchase_sum) AS purchase_sums,
       count(DISTINCT regular_points_received) AS regular_received,
       count(DISTINCT express_points_received) AS express_received,
       count(DISTINCT regular_points_spent) AS regular_spent,
       count(DISTINCT express_points_spent) AS express_spent
FROM purchases
GROUP BY transaction_id
HAVING greatest(count(DISTINCT client_id), count(DISTINCT store_id), count(DISTINCT purchase_sum),
                count(DISTINCT regular_points_received), count(DISTINCT express_points_received),
                count(DISTINCT regular_points_spent), count(DISTINCT express_points_spent)) > 1;
