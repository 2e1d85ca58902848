-- Response rate of each arm over all labelled clients and their difference.
SELECT count(*) FILTER (WHERE treatment_flg = 1) AS treated_clients,
       count(*) FILTER (WHERE treatment_flg = 0) AS control_clients,
       avg(target) FILTER (WHERE treatment_flg = 1) AS treated_rate,
       avg(target) FILTER (WHERE treatment_flg = 0) AS control_rate,
       avg(target) FILTER (WHERE treatment_flg = 1) - avg(target) FILTER (WHERE treatment_flg = 0) AS difference
FROM uplift_train;
