-- Pearson's test for each `test` in the relation `pairs(test, down, across)`, on every cell.
WITH downs AS (SELECT test, down, count(*) AS n FROM pairs GROUP BY ALL),
acrosses AS (SELECT test, across, count(*) AS n FROM pairs GROUP BY ALL),
seen AS (SELECT test, down, across, count(*) AS n FROM pairs GROUP BY ALL),
shapes AS (
    SELECT test, count(*) AS rows_used,
           ((count(DISTINCT down) - 1) * (count(DISTINCT across) - 1))::INT AS dof
    FROM pairs GROUP BY test
), cells AS (
    SELECT test, down, across, rows_used, dof,
           coalesce(seen.n, 0) AS observed, downs.n * acrosses.n / rows_used AS expected
    FROM shapes JOIN downs USING (test) JOIN acrosses USING (test)
    LEFT JOIN seen USING (test, down, across)
), statistics AS (
    SELECT *,
           sum(pow(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0), 2) / expected)
               OVER (PARTITION BY test) AS chi2
    FROM cells
)
SELECT * FROM {{_chi_square_tail}}
