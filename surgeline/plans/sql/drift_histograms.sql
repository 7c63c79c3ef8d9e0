-- Ten equal-width bins per model input over both samples, with counts and shares per sample.
WITH samples AS (
    SELECT 'avg_quantity' AS column_name, false AS cur, avg_quantity AS v FROM drift_baseline
    UNION ALL SELECT 'avg_quantity', true, avg_quantity FROM demand_requests
    UNION ALL SELECT 'hour_of_day', false, CAST(hour_of_day AS DOUBLE) FROM drift_baseline
    UNION ALL SELECT 'hour_of_day', true, CAST(hour_of_day AS DOUBLE) FROM demand_requests
), clean AS (
    SELECT * FROM samples WHERE v IS NOT NULL AND NOT isnan(v) AND NOT isinf(v)
), bounds AS (
    SELECT column_name, min(v) AS lo, max(v) AS hi, count(*) FILTER (WHERE NOT cur) AS nb,
           count(*) FILTER (WHERE cur) AS nc
    FROM clean GROUP BY column_name
), bins AS (
    SELECT b.column_name, i AS bin,
           CASE WHEN lo = hi THEN lo ELSE lo + (i - 1) * ((hi - lo) / 10) END AS lower,
           CASE WHEN lo = hi THEN hi WHEN i = 10 THEN hi ELSE lo + i * ((hi - lo) / 10) END AS upper, nb, nc
    FROM bounds b, range(1, 11) t(i)
    WHERE lo <> hi OR i = 1
), counted AS (
    SELECT c.column_name,
           CASE WHEN lo = hi THEN 1 ELSE least(CAST(floor((v - lo) / ((hi - lo) / 10)) AS INTEGER) + 1, 10) END AS bin,
           count(*) FILTER (WHERE NOT cur) AS bc, count(*) FILTER (WHERE cur) AS cc
    FROM clean c JOIN bounds USING (column_name) GROUP BY ALL
)
SELECT b.column_name, CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       coalesce(c.bc, 0) AS baseline_count, coalesce(c.cc, 0) AS current_count,
       coalesce(c.bc, 0) / b.nb AS baseline_share, coalesce(c.cc, 0) / b.nc AS current_share
FROM bins b LEFT JOIN counted c USING (column_name, bin)
