-- Twelve earlier-application features per client; rows count as stored.
WITH p AS (
  SELECT SK_ID_CURR, SK_ID_PREV, NAME_CONTRACT_STATUS, DAYS_DECISION,
         CASE WHEN (CAST(AMT_APPLICATION AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_APPLICATION END AS app_amt,
         CASE WHEN (CAST(AMT_CREDIT AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_CREDIT END AS credit_amt,
         CASE WHEN (CAST(AMT_DOWN_PAYMENT AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_DOWN_PAYMENT END AS down,
         CASE WHEN (CAST(AMT_GOODS_PRICE AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_GOODS_PRICE END AS goods
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
       count(SK_ID_PREV)::BIGINT AS PREV_COUNT,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END)::BIGINT AS PREV_APPROVED_SUM,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END)::BIGINT AS PREV_REFUSED_SUM,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) / count(*) AS PREV_APPROVAL_RATE,
       avg(app_amt) AS PREV_AMT_APPLICATION_MEAN,
       avg(credit_amt) AS PREV_AMT_CREDIT_MEAN,
       avg(app_amt - credit_amt) AS PREV_AMT_DIFF_MEAN,
       avg(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
       min(DAYS_DECISION)::BIGINT AS PREV_DAYS_DECISION_MIN,
       avg(down) AS PREV_DOWN_PAYMENT_MEAN,
       avg(goods) AS PREV_GOODS_PRICE_MEAN,
       sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) / nullif(count(SK_ID_PREV), 0) AS PREV_REFUSED_RATIO
FROM p GROUP BY SK_ID_CURR
