-- Seven base features per client.
-- Reference for the Spark job of the same name, over views named after the input tables.
SELECT c.client_id,
       CAST(CASE WHEN c.gender = 'M' THEN 1 ELSE 0 END AS INTEGER) AS gender_M,
       CAST(CASE WHEN c.gender = 'F' THEN 1 ELSE 0 END AS INTEGER) AS gender_F,
       CAST(CASE WHEN c.gender = 'U' THEN 1 ELSE 0 END AS INTEGER) AS gender_U,
       CAST(coalesce(c.age, 0) AS BIGINT) AS age,
       coalesce(epoch(c.first_issue_date), 0) AS first_issue_time,
       coalesce(epoch(c.first_redeem_date), 0) AS first_redeem_time,
       coalesce(epoch(c.first_redeem_date) - epoch(c.first_issue_date), 0) AS issue_redeem_delay
FROM loyalty_clients AS c;
