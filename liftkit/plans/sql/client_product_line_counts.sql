-- Purchase lines for every (client, product) pair.
SELECT client_id, product_id, count(*) AS lines
FROM purchases
WHERE product_id IS NOT NULL
GROUP BY client_id, product_id;
