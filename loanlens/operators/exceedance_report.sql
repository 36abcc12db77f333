-- Bureau credits overdue more than 730 days, and credits with an overdue amount.
SELECT count(*)::BIGINT AS rows,
       sum(CASE WHEN CREDIT_DAY_OVERDUE > 730 THEN 1 ELSE 0 END)::BIGINT AS over_limit,
       (sum(CASE WHEN CREDIT_DAY_OVERDUE > 730 THEN 1 ELSE 0 END) / count(*))::DOUBLE AS share,
       sum(CASE WHEN AMT_CREDIT_SUM_OVERDUE > 0 AND NOT (CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR) LIKE '%nan') THEN 1 ELSE 0 END)::BIGINT AS with_overdue_amount,
       (sum(CASE WHEN AMT_CREDIT_SUM_OVERDUE > 0 AND NOT (CAST(AMT_CREDIT_SUM_OVERDUE AS VARCHAR) LIKE '%nan') THEN 1 ELSE 0 END) / count(*))::DOUBLE AS overdue_amount_share
FROM bureau
