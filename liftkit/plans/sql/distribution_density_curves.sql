-- Gaussian kernel density (bandwidth s * n^(-1/5)) of eight purchase
-- distributions on 100 points from min - 3h to max + 3h.
WITH per_client AS (
  SELECT client_id, count(*) AS n FROM purchases GROUP BY client_id
),
txn AS (
  SELECT client_id, transaction_id, avg(purchase_sum) AS v FROM purchases GROUP BY client_id, transaction_id
),
mins AS (
  SELECT client_id, min(v) AS m FROM txn GROUP BY client_id HAVING min(v) IS NOT NULL
),
vals AS (
  SELECT 'lines_per_client' AS distribution, CAST(n AS DOUBLE) AS value FROM per_client
  UNION ALL SELECT 'log_lines_per_client', ln(n) FROM per_client
  UNION ALL SELECT 'min_transaction_value', m FROM mins
  UNION ALL SELECT 'log_min_transaction_value', CASE WHEN m > 0 THEN ln(m) ELSE 0 END FROM mins
  UNION ALL SELECT 'express_points_received', express_points_received FROM purchases WHERE express_points_received IS NOT NULL
  UNION ALL SELECT 'regular_points_spent', regular_points_spent FROM purchases WHERE regular_points_spent IS NOT NULL
  UNION ALL SELECT 'express_points_spent', express_points_spent FROM purchases WHERE express_points_spent IS NOT NULL
  UNION ALL SELECT 'trn_sum_from_iss', trn_sum_from_iss FROM purchases WHERE trn_sum_from_iss IS NOT NULL
),
stats AS (
  SELECT distribution, count(*) AS n, min(value) AS mn, max(value) AS mx, stddev_samp(value) AS s
  FROM vals GROUP BY distribution
),
params AS (
  SELECT distribution, n, mn, mx, s * pow(n, -0.2) AS h FROM stats WHERE n >= 2 AND s > 0
),
grid AS (
  SELECT distribution, n, h, j + 1 AS point, mn - 3 * h + j * ((mx - mn + 6 * h) / 99) AS x
  FROM params CROSS JOIN range(0, 100) AS t(j)
)
SELECT g.distribution, CAST(g.point AS INTEGER) AS point, g.x,
       sum(exp(-0.5 * ((g.x - v.value) / g.h) * ((g.x - v.value) / g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid AS g JOIN vals AS v USING (distribution)
GROUP BY g.distribution, g.point, g.x, g.n, g.h;
