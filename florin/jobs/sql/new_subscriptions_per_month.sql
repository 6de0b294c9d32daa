-- New subscriptions per start month.
SELECT strftime(startdatum, '%Y-%m') AS month, count(*) AS subscriptions FROM subscriptions GROUP BY 1
