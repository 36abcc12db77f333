-- Bureau numeric summaries, plus the same figures for debt after cleaning.
WITH u AS (
SELECT 'DAYS_CREDIT' AS column_name, DAYS_CREDIT::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'CREDIT_DAY_OVERDUE' AS column_name, CREDIT_DAY_OVERDUE::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'DAYS_CREDIT_ENDDATE' AS column_name, DAYS_CREDIT_ENDDATE::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'AMT_CREDIT_SUM' AS column_name, AMT_CREDIT_SUM::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'AMT_CREDIT_SUM_DEBT' AS column_name, AMT_CREDIT_SUM_DEBT::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'AMT_CREDIT_SUM_LIMIT' AS column_name, AMT_CREDIT_SUM_LIMIT::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'AMT_CREDIT_SUM_OVERDUE' AS column_name, AMT_CREDIT_SUM_OVERDUE::DOUBLE AS v FROM bureau
UNION ALL
SELECT 'AMT_CREDIT_SUM_DEBT_CLEANED', CASE WHEN AMT_CREDIT_SUM_DEBT IS NULL OR (CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR) LIKE '%nan') OR AMT_CREDIT_SUM_DEBT < 0 THEN 0.0 ELSE AMT_CREDIT_SUM_DEBT END FROM bureau
),
c AS (SELECT column_name, CASE WHEN (CAST(v AS VARCHAR) LIKE '%nan') THEN NULL ELSE v END AS v FROM u)
SELECT column_name, min(v) AS min, max(v) AS max, avg(v) AS mean, median(v)::DOUBLE AS median,
       (count(*) - count(v))::BIGINT AS missing_count, (100.0 * (count(*) - count(v)) / count(*))::DOUBLE AS missing_pct
FROM c GROUP BY column_name
