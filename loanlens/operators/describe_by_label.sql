-- Count, mean, deviation and interpolated quartiles by label and overall.
WITH u AS (
  UNPIVOT (SELECT TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH,
                  DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED FROM application)
  ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED INTO NAME variable VALUE v
),
c AS (SELECT variable, TARGET, v FROM u WHERE NOT (CAST(v AS VARCHAR) LIKE '%nan')),
g AS (SELECT variable, TARGET, v FROM c UNION ALL SELECT variable, NULL, v FROM c)
SELECT variable, TARGET::INTEGER AS TARGET, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM g GROUP BY variable, TARGET
