-- How often each positive express-points value occurs, commonest first.
SELECT express_points_received AS value, count(*) AS lines
FROM purchases
WHERE express_points_received > 0
GROUP BY express_points_received
ORDER BY lines DESC, value ASC;
