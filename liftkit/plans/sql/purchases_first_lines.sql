-- The first 200,000 purchase lines in stored order.
SELECT * FROM purchases LIMIT 200000;
