-- Fifty equal-width bins of DAYS_BIRTH per label over each label's own range.
WITH d AS (SELECT TARGET, DAYS_BIRTH AS x FROM application WHERE DAYS_BIRTH IS NOT NULL),
r AS (SELECT TARGET, min(x) AS m, max(x) AS mx FROM d GROUP BY TARGET),
b AS (
  SELECT d.TARGET, CASE WHEN r.mx = r.m THEN 25 WHEN d.x = r.mx THEN 49
                        ELSE least(((d.x - r.m) * 50) // (r.mx - r.m), 49) END AS bin
  FROM d JOIN r USING (TARGET)
),
c AS (SELECT TARGET, bin, count(*) AS n FROM b GROUP BY ALL),
g AS (
  SELECT r.TARGET, k AS bin,
         CASE WHEN r.mx = r.m THEN r.m - 0.5 ELSE r.m::DOUBLE END AS lo,
         CASE WHEN r.mx = r.m THEN 1.0 / 50 ELSE (r.mx::DOUBLE - r.m::DOUBLE) / 50 END AS w
  FROM r CROSS JOIN range(0, 50) t(k)
)
SELECT g.TARGET::INTEGER AS TARGET, g.bin::INTEGER AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.TARGET = g.TARGET AND c.bin = g.bin
