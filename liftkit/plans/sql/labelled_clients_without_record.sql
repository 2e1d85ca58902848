-- Labelled or test client ids without a client record.
SELECT DISTINCT client_id, 'uplift_train' AS source FROM uplift_train AS t
WHERE NOT EXISTS (SELECT 1 FROM loyalty_clients AS c WHERE c.client_id = t.client_id)
UNION ALL
SELECT DISTINCT client_id, 'uplift_test' AS source FROM uplift_test AS t
WHERE NOT EXISTS (SELECT 1 FROM loyalty_clients AS c WHERE c.client_id = t.client_id);
