-- Null share, mean and quantiles of the selected features in each part.
WITH features AS ({selected_client_features}),
parts AS (
  SELECT client_id, part FROM ({holdout_split})
  UNION ALL
  SELECT client_id, 'test' FROM uplift_test
),
long AS (
  SELECT client_id, feature, CAST(value AS DOUBLE) AS value
  FROM (SELECT client_id, COLUMNS(* EXCLUDE (client_id))::DOUBLE FROM features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (client_id))))
)
SELECT part, feature, count(*) AS clients,
       1 - count(value) / count(*) AS null_share,
       avg(value) AS mean,
       quantile_cont(value, 0.05) AS p05,
       quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75,
       quantile_cont(value, 0.95) AS p95
FROM parts JOIN long USING (client_id)
GROUP BY part, feature;
