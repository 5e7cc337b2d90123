-- Each customer's months with a delivered order, with its first such month and the months since.
SELECT *, min(month) OVER (PARTITION BY cliente_id) AS first_month, date_diff('month', first_month, month) AS months_on
FROM (SELECT DISTINCT cliente_id, month FROM deliveries)
