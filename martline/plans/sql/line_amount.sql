-- Exact line amount: price rounded to cents times quantity (null when either is null).
CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) * CAST(quantity AS DECIMAL(18,0))
