-- Movements other than opening balances, count differences and revaluations.
SELECT * FROM mb51
WHERE movement_type NOT IN ('561', '562', '565', '951', '952', '998', '999')
