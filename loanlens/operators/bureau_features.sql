-- Fourteen bureau-credit features per client (NaN amounts are missing).
WITH b AS (
  SELECT SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_DAY_OVERDUE, DAYS_CREDIT,
         CASE WHEN (CAST(AMT_CREDIT_SUM AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_CREDIT_SUM END AS amt,
         CASE WHEN (CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_CREDIT_SUM_DEBT END AS debt
  FROM bureau WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       count(SK_ID_BUREAU)::BIGINT AS BUREAU_COUNT,
       sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_ACTIVE_SUM,
       sum(CASE WHEN CREDIT_ACTIVE = 'Closed' THEN 1 ELSE 0 END)::BIGINT AS BUREAU_CLOSED_SUM,
       sum(CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END)::BIGINT AS BUREAU_DPD_SUM,
       sum(CASE WHEN CREDIT_DAY_OVERDUE > 0 THEN 1 ELSE 0 END) / count(*) AS BUREAU_DPD_RATE,
       max(CREDIT_DAY_OVERDUE)::BIGINT AS BUREAU_CREDIT_DAY_OVERDUE_MAX,
       avg(CREDIT_DAY_OVERDUE) AS BUREAU_CREDIT_DAY_OVERDUE_MEAN,
       avg(amt) AS BUREAU_AMT_CREDIT_SUM_MEAN,
       max(amt) AS BUREAU_AMT_CREDIT_SUM_MAX,
       avg(debt) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
       max(debt) AS BUREAU_AMT_CREDIT_SUM_DEBT_MAX,
       avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
       min(DAYS_CREDIT)::BIGINT AS BUREAU_DAYS_CREDIT_MIN,
       sum(CASE WHEN CREDIT_ACTIVE = 'Active' THEN 1 ELSE 0 END) / nullif(count(SK_ID_BUREAU), 0) AS BUREAU_ACTIVE_RATIO
FROM b GROUP BY SK_ID_CURR
