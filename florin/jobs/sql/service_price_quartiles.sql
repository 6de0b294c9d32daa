-- Five-number price summary per service with at least fifteen subscriptions.
SELECT naam_dienst, count(*) AS n_prices, min(netto_prijs) AS min_price,
       quantile_cont(netto_prijs, 0.25) AS q1, quantile_cont(netto_prijs, 0.5) AS median,
       quantile_cont(netto_prijs, 0.75) AS q3, max(netto_prijs) AS max_price
FROM subscriptions
WHERE netto_prijs IS NOT NULL AND naam_dienst IN (SELECT naam_dienst FROM subscriptions WHERE naam_dienst IS NOT NULL GROUP BY 1 HAVING count(*) >= 15)
GROUP BY naam_dienst
