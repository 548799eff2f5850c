WITH {gold}, {width}
SELECT CAST(width AS BIGINT) AS width, count(*) AS n_rows FROM widths GROUP BY width
