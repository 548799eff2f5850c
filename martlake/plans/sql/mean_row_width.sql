WITH {gold}, {width}
SELECT avg(width) AS mean_width FROM widths
