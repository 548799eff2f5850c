WITH {gold}
SELECT count(*) AS n_rows FROM gold
