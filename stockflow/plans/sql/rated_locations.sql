-- Every location with the euro rate of its currency, if there is one.
SELECT locations.*, exchange_rate
FROM locations LEFT JOIN zfi ON currency = from_currency
