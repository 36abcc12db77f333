-- Gaussian kernel density of applicant income on 200 grid points, Scott's bandwidth.
WITH v AS (
  SELECT AMT_INCOME_TOTAL AS x FROM application
  WHERE AMT_INCOME_TOTAL IS NOT NULL AND NOT (CAST(AMT_INCOME_TOTAL AS VARCHAR) LIKE '%nan')
),
s AS (SELECT count(x) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT k::INTEGER AS point, lo + (hi - lo) * k / 199 AS gx, n, sd, lo, hi FROM s, range(200) t(k)),
d AS (
  SELECT g.point, g.gx, g.n, g.lo, g.hi,
         CASE WHEN g.n >= 2 AND g.sd > 0 THEN
           sum(exp(-0.5 * pow((g.gx - v.x) / (g.sd * pow(g.n, -0.2)), 2)))
             / (g.n * (g.sd * pow(g.n, -0.2)) * sqrt(2 * pi()))
         END AS density
  FROM g LEFT JOIN v ON TRUE
  GROUP BY g.point, g.gx, g.n, g.sd, g.lo, g.hi
)
SELECT point, gx::DOUBLE AS x, density::DOUBLE AS density,
       (density * n * (hi - lo) / 100)::DOUBLE AS count_scaled
FROM d
