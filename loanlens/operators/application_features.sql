-- Core applicant attributes with the credit-to-income ratio, one row per client.
SELECT DISTINCT ON (SK_ID_CURR) SK_ID_CURR,
       AMT_INCOME_TOTAL AS income, AMT_CREDIT AS credit, AMT_ANNUITY AS annuity,
       CASE WHEN AMT_INCOME_TOTAL IS NULL OR (CAST(AMT_INCOME_TOTAL AS VARCHAR) LIKE '%nan') OR AMT_INCOME_TOTAL = 0
                 OR AMT_CREDIT IS NULL OR (CAST(AMT_CREDIT AS VARCHAR) LIKE '%nan') THEN NULL
            ELSE AMT_CREDIT / AMT_INCOME_TOTAL END AS credit_income_ratio,
       DAYS_BIRTH AS days_birth, DAYS_EMPLOYED AS days_employed
FROM application
