-- Box-plot figures of key applicant amounts and ages per label.
WITH u AS (
  UNPIVOT (SELECT TARGET, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH::DOUBLE AS DAYS_BIRTH,
                  DAYS_EMPLOYED::DOUBLE AS DAYS_EMPLOYED FROM application)
  ON AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, DAYS_BIRTH, DAYS_EMPLOYED INTO NAME variable VALUE v
),
c AS (SELECT variable, TARGET, v FROM u WHERE NOT (CAST(v AS VARCHAR) LIKE '%nan')),
q AS (SELECT variable, TARGET, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM c GROUP BY ALL),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.variable, f.TARGET::INTEGER AS TARGET, any_value(f.q1) AS q1, any_value(f.median) AS median,
       any_value(f.q3) AS q3, any_value(f.iqr) AS iqr,
       min(CASE WHEN c.v >= f.lf AND c.v <= f.uf THEN c.v END) AS lower_whisker,
       max(CASE WHEN c.v >= f.lf AND c.v <= f.uf THEN c.v END) AS upper_whisker,
       sum(CASE WHEN c.v >= f.lf AND c.v <= f.uf THEN 0 ELSE 1 END)::BIGINT AS outliers
FROM c JOIN f ON f.variable = c.variable AND f.TARGET = c.TARGET
GROUP BY f.variable, f.TARGET
