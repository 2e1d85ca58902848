-- Means of the selected features in both arms (missing values as 0) and their
-- difference over the pooled standard deviation.
WITH features AS ({selected_client_features}),
long AS (
  SELECT client_id, feature, coalesce(value, 0) AS value
  FROM (SELECT client_id, COLUMNS(* EXCLUDE (client_id))::DOUBLE FROM features)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (client_id))))
),
arms AS (
  SELECT feature,
         avg(value) FILTER (WHERE treatment_flg = 1) AS treated_mean,
         avg(value) FILTER (WHERE treatment_flg = 0) AS control_mean,
         var_samp(value) FILTER (WHERE treatment_flg = 1) AS v1,
         var_samp(value) FILTER (WHERE treatment_flg = 0) AS v0
  FROM uplift_train JOIN long USING (client_id)
  GROUP BY feature
)
SELECT feature, treated_mean, control_mean,
       CASE WHEN v1 + v0 > 0 THEN (treated_mean - control_mean) / sqrt((v1 + v0) / 2) END AS standardised_difference
FROM arms;
