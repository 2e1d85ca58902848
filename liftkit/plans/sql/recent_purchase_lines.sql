-- Purchase lines at or after the cutoff.
SELECT * FROM purchases WHERE transaction_datetime >= TIMESTAMP '2019-02-18 00:00:00';
