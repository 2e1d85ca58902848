-- Freedman-Diaconis histograms (at most 50 bins, zero counts kept) of eight
-- purchase distributions.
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
  SELECT distribution, count(*) AS n, min(value) AS mn, max(value) AS mx,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM vals GROUP BY distribution
),
layout AS (
  SELECT distribution,
         CAST(least(greatest(
           CASE WHEN n < 2 THEN 1
                WHEN 2 * (q3 - q1) / pow(n, CAST(1 AS DOUBLE) / 3) > 0
                  THEN ceil((mx - mn) / (2 * (q3 - q1) / pow(n, CAST(1 AS DOUBLE) / 3)))
                ELSE floor(sqrt(n)) END, 1), 50) AS INTEGER) AS bins,
         CASE WHEN mx = mn THEN mn - 0.5 ELSE mn END AS lo,
         CASE WHEN mx = mn THEN mx + 0.5 ELSE mx END AS hi
  FROM stats
),
counted AS (
  SELECT v.distribution,
         CAST(least(floor((v.value - l.lo) * l.bins / (l.hi - l.lo)) + 1, l.bins) AS INTEGER) AS bin,
         count(*) AS cnt
  FROM vals AS v JOIN layout AS l USING (distribution)
  GROUP BY 1, 2
),
grid AS (
  SELECT distribution, bins, lo, hi, unnest(range(1, bins + 1)) AS bin FROM layout
)
SELECT g.distribution, CAST(g.bin AS INTEGER) AS bin,
       g.lo + (g.bin - 1) * ((g.hi - g.lo) / g.bins) AS lower,
       g.lo + g.bin * ((g.hi - g.lo) / g.bins) AS upper,
       coalesce(c.cnt, 0) AS count
FROM grid AS g LEFT JOIN counted AS c USING (distribution, bin);
