-- Distinct products and lines for every (client, store) pair with a store.
SELECT client_id, store_id, count(DISTINCT product_id) AS distinct_products, count(*) AS lines
FROM purchases
WHERE store_id IS NOT NULL
GROUP BY client_id, store_id;
