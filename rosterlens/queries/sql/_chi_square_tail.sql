-- Adds `p`, the upper tail of `chi2` at `dof` degrees of freedom, to the relation `statistics`.
-- It sums the power series of the lower incomplete gamma function.
SELECT *,
       CASE WHEN dof = 0 OR chi2 = 0 THEN 1
            WHEN chi2 > 200 + 4 * dof THEN 0
            WHEN chi2 > 0 THEN greatest(0, 1 - list_sum([
                exp((dof / 2 + k) * ln(chi2 / 2) - chi2 / 2 - lgamma(dof / 2 + k + 1))
                FOR k IN range(400 + 4 * dof)
            ])) END AS p
FROM statistics
