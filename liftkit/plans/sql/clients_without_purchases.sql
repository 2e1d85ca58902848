-- Clients who have no purchase line at all.
SELECT client_id, first_issue_date FROM loyalty_clients AS c
WHERE NOT EXISTS (SELECT 1 FROM purchases AS p WHERE p.client_id = c.client_id);
