-- Bureau credits with missing or negative debt set to 0.
SELECT "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_CURRENCY", "DAYS_CREDIT", "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_ENDDATE_FACT", "AMT_CREDIT_MAX_OVERDUE", "CNT_CREDIT_PROLONG", "AMT_CREDIT_SUM", CASE WHEN AMT_CREDIT_SUM_DEBT IS NULL OR (CAST(AMT_CREDIT_SUM_DEBT AS VARCHAR) LIKE '%nan') OR AMT_CREDIT_SUM_DEBT < 0 THEN 0.0 ELSE AMT_CREDIT_SUM_DEBT END AS AMT_CREDIT_SUM_DEBT, "AMT_CREDIT_SUM_LIMIT", "AMT_CREDIT_SUM_OVERDUE", "CREDIT_TYPE", "DAYS_CREDIT_UPDATE", "AMT_ANNUITY" FROM bureau
