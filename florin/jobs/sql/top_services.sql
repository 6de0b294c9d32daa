-- The ten services with the most subscriptions.
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, naam_dienst) AS INTEGER) AS rank,
       naam_dienst, count(*) AS subscriptions
FROM subscriptions WHERE naam_dienst IS NOT NULL
GROUP BY naam_dienst
QUALIFY rank <= 10
