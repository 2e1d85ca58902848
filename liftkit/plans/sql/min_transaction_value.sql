-- Each purchasing client's smallest per-transaction mean purchase_sum and its log.
WITH txn AS (
  SELECT client_id, transaction_id, avg(purchase_sum) AS v
  FROM purchases GROUP BY client_id, transaction_id
)
SELECT client_id, min(v) AS min_purchase_sum,
       CASE WHEN min(v) > 0 THEN ln(min(v)) ELSE 0 END AS log_min_purchase_sum
FROM txn
GROUP BY client_id
HAVING min(v) IS NOT NULL;
