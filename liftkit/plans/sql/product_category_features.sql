-- Shares of each client's purchase lines by top category (in ascending order),
-- own brand and alcohol; lines of products outside the catalogue do not count.
WITH lines AS (
  SELECT p.client_id, q.level_1, q.is_own_trademark, q.is_alcohol
  FROM purchases AS p JOIN products AS q USING (product_id)
),
totals AS (
  SELECT client_id, count(*) AS n,
         count(*) FILTER (WHERE is_own_trademark = 1) / count(*) AS own_trademark_share,
         count(*) FILTER (WHERE is_alcohol = 1) / count(*) AS alcohol_share
  FROM lines GROUP BY client_id
),
per_category AS (SELECT client_id, level_1, count(*) AS k FROM lines GROUP BY client_id, level_1),
shares AS (
  SELECT t.client_id, list(coalesce(p.k, 0) / t.n ORDER BY c.level_1) AS category_shares
  FROM totals AS t CROSS JOIN (SELECT DISTINCT level_1 FROM products) AS c
  LEFT JOIN per_category AS p ON p.client_id = t.client_id AND p.level_1 = c.level_1
  GROUP BY t.client_id
)
SELECT c.client_id, s.category_shares, t.own_trademark_share, t.alcohol_share
FROM loyalty_clients AS c
LEFT JOIN totals AS t ON t.client_id = c.client_id
LEFT JOIN shares AS s ON s.client_id = c.client_id;
