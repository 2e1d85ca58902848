-- Issue and redemption date parts per client.
-- Reference for the Spark job of the same name, over views named after the input tables.
SELECT c.client_id,
       CAST(day(c.first_issue_date) AS INTEGER) AS first_issue_day,
       CAST(month(c.first_issue_date) AS INTEGER) AS first_issue_month,
       CAST(year(c.first_issue_date) AS INTEGER) AS first_issue_year,
       CAST(day(c.first_redeem_date) AS INTEGER) AS first_redeem_day,
       CAST(month(c.first_redeem_date) AS INTEGER) AS first_redeem_month,
       CAST(year(c.first_redeem_date) AS INTEGER) AS first_redeem_year
FROM loyalty_clients AS c;
