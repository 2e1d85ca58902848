-- Purchase lines whose client_id equals no client record.
SELECT * FROM purchases AS p
WHERE NOT EXISTS (SELECT 1 FROM loyalty_clients AS c WHERE c.client_id = p.client_id);
