-- Seven instalment features per client of previous_application, history
-- bridged through the distinct loan keys each client owns.
WITH loans AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR FROM previous_application
  WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL
),
i AS (
  SELECT SK_ID_PREV,
         CASE WHEN (CAST(DAYS_INSTALMENT AS VARCHAR) LIKE '%nan') THEN NULL ELSE DAYS_INSTALMENT END AS due_day,
         CASE WHEN (CAST(DAYS_ENTRY_PAYMENT AS VARCHAR) LIKE '%nan') THEN NULL ELSE DAYS_ENTRY_PAYMENT END AS pay_day,
         CASE WHEN (CAST(AMT_INSTALMENT AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_INSTALMENT END AS due_amt,
         CASE WHEN (CAST(AMT_PAYMENT AS VARCHAR) LIKE '%nan') THEN NULL ELSE AMT_PAYMENT END AS paid_amt
  FROM installments
),
h AS (
  SELECT l.SK_ID_CURR, i.SK_ID_PREV AS hist_loan, i.due_day, i.due_amt, i.paid_amt,
         CASE WHEN i.pay_day - i.due_day < 0 THEN 0.0 ELSE i.pay_day - i.due_day END AS dpd
  FROM loans l LEFT JOIN i ON i.SK_ID_PREV = l.SK_ID_PREV
),
s AS (
  SELECT SK_ID_CURR,
         count(hist_loan) AS n_all,
         sum(CASE WHEN dpd > 0 THEN 1 ELSE 0 END) AS l_all,
         count(dpd) AS c_all, sum(dpd) AS s_all, max(dpd) AS mx_all,
         coalesce(sum(paid_amt), 0) AS paid, coalesce(sum(due_amt), 0) AS due,
         sum(CASE WHEN due_day >= -180 THEN 1 ELSE 0 END) AS n_rec,
         sum(CASE WHEN due_day >= -180 AND dpd > 0 THEN 1 ELSE 0 END) AS l_rec,
         count(CASE WHEN due_day >= -180 THEN dpd END) AS c_rec,
         sum(CASE WHEN due_day >= -180 THEN dpd END) AS s_rec,
         max(CASE WHEN dpd > 0 THEN due_day END) AS last_late
  FROM h GROUP BY SK_ID_CURR
),
f AS (
  SELECT SK_ID_CURR, n_all, n_rec, l_all, l_rec, mx_all, paid, due, last_late,
    CASE WHEN n_all = 0 THEN 0.0 WHEN c_all > 0 THEN s_all / c_all END AS mean_all,
    CASE WHEN n_rec = 0 THEN 0.0 WHEN c_rec > 0 THEN s_rec / c_rec END AS mean_rec
  FROM s
)
SELECT SK_ID_CURR,
       (CASE WHEN n_all = 0 THEN 0.0 ELSE l_all / n_all END)::DOUBLE AS inst_late_ratio_all,
       mean_all::DOUBLE AS inst_dpd_mean_all,
       (CASE WHEN n_all = 0 THEN 0.0 ELSE mx_all END)::DOUBLE AS inst_dpd_max_all,
       (CASE WHEN due > 0 THEN paid / due ELSE 1.0 END)::DOUBLE AS inst_payment_ratio_all,
       (CASE WHEN n_rec = 0 THEN 0.0 ELSE l_rec / n_rec END)::DOUBLE AS inst_late_ratio_last_6m,
       (CASE WHEN n_rec = 0 THEN 0.0 ELSE mean_rec - mean_all END)::DOUBLE AS inst_dpd_trend,
       floor(abs(last_late) / 30)::BIGINT AS months_since_last_late_inst
FROM f
