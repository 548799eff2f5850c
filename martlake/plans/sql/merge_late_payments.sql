WITH {gold}
SELECT * FROM gold
