SELECT valid_from, max(rate) AS rate FROM exchange_rates
WHERE upper(currency_code) = 'EUR' AND rate IS NOT NULL
GROUP BY valid_from
