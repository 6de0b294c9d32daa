-- Known prices of services with at least fifteen subscriptions.
SELECT subscription_id, naam_dienst, netto_prijs FROM subscriptions
WHERE netto_prijs IS NOT NULL AND naam_dienst IN (SELECT naam_dienst FROM subscriptions WHERE naam_dienst IS NOT NULL GROUP BY 1 HAVING count(*) >= 15)
