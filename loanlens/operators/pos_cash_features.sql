-- Eight days-past-due features per client of previous_application, history
-- bridged through the distinct loan keys each client owns.
WITH loans AS (
  SELECT DISTINCT SK_ID_PREV, SK_ID_CURR FROM previous_application
  WHERE SK_ID_PREV IS NOT NULL AND SK_ID_CURR IS NOT NULL
),
h AS (
  SELECT l.SK_ID_CURR, p.SK_ID_PREV AS hist_loan, p.MONTHS_BALANCE AS m, p.SK_DPD AS d
  FROM loans l LEFT JOIN pos_cash p ON p.SK_ID_PREV = l.SK_ID_PREV
),
s AS (
  SELECT SK_ID_CURR,
         count(hist_loan) AS n_all, count(d) AS c_all, sum(d) AS s_all,
         sum(CASE WHEN hist_loan IS NOT NULL AND d > 0 THEN 1 ELSE 0 END) AS l_all,
         sum(CASE WHEN m >= -6 THEN 1 ELSE 0 END) AS n_rec,
         count(CASE WHEN m >= -6 THEN d END) AS c_rec, sum(CASE WHEN m >= -6 THEN d END) AS s_rec,
         sum(CASE WHEN m >= -6 AND d > 0 THEN 1 ELSE 0 END) AS l_rec,
         sum(CASE WHEN m < -6 THEN 1 ELSE 0 END) AS n_old,
         count(CASE WHEN m < -6 THEN d END) AS c_old, sum(CASE WHEN m < -6 THEN d END) AS s_old,
         sum(CASE WHEN m < -6 AND d > 0 THEN 1 ELSE 0 END) AS l_old,
         max(CASE WHEN d > 0 THEN m END) AS last_late
  FROM h GROUP BY SK_ID_CURR
),
f AS (
  SELECT SK_ID_CURR,
    CASE WHEN n_all = 0 THEN 0.0 WHEN c_all > 0 THEN s_all / c_all END AS mean_all,
    CASE WHEN n_all = 0 THEN 0.0 ELSE l_all / n_all END AS late_all,
    CASE WHEN n_rec = 0 THEN 0.0 WHEN c_rec > 0 THEN s_rec / c_rec END AS mean_rec,
    CASE WHEN n_rec = 0 THEN 0.0 ELSE l_rec / n_rec END AS late_rec,
    CASE WHEN n_old = 0 THEN 0.0 WHEN c_old > 0 THEN s_old / c_old END AS mean_old,
    CASE WHEN n_old = 0 THEN 0.0 ELSE l_old / n_old END AS late_old,
    last_late
  FROM s
)
SELECT SK_ID_CURR,
       mean_all::DOUBLE AS pos_dpd_mean_all, late_all::DOUBLE AS pos_late_ratio_all,
       mean_rec::DOUBLE AS pos_dpd_mean_last_6m, late_rec::DOUBLE AS pos_late_ratio_last_6m,
       mean_old::DOUBLE AS pos_dpd_mean_older, late_old::DOUBLE AS pos_late_ratio_older,
       (mean_rec - mean_old)::DOUBLE AS pos_dpd_trend,
       abs(last_late)::BIGINT AS months_since_last_late_pos
FROM f
