WITH {gold}, {width},
tot AS (SELECT CAST(coalesce(sum(width), 0) AS BIGINT) AS total_width FROM widths)
SELECT t.target_bytes, total_width, CAST(greatest(1, floor(total_width / t.target_bytes)) AS BIGINT) AS n_files
FROM tot, (VALUES (1048576::BIGINT), (134217728::BIGINT)) t(target_bytes)
