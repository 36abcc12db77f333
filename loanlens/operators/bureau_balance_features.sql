-- Lateness features per client from the monthly status of credits with other lenders.
WITH m AS (
  SELECT c.SK_ID_CURR, b.MONTHS_BALANCE AS m, b.STATUS AS s,
         b.STATUS IN ('1', '2', '3', '4', '5') AS late, b.STATUS IN ('0', '1', '2', '3', '4', '5', 'C') AS known
  FROM (SELECT DISTINCT SK_ID_CURR, SK_ID_BUREAU FROM bureau WHERE SK_ID_CURR IS NOT NULL) c
  LEFT JOIN bureau_balance b USING (SK_ID_BUREAU)
), r AS (
  SELECT SK_ID_CURR, count(m) AS months,
         coalesce(count(*) FILTER (late) / nullif(count(*) FILTER (known), 0), 0) AS every,
         coalesce(count(*) FILTER (late AND m >= -6) / nullif(count(*) FILTER (known AND m >= -6), 0), 0) AS recent,
         coalesce(count(*) FILTER (late AND m < -6) / nullif(count(*) FILTER (known AND m < -6), 0), 0) AS older,
         max(s) FILTER (known AND s <> 'C') AS worst, max(m) FILTER (late) AS last_late
  FROM m GROUP BY SK_ID_CURR
)
SELECT SK_ID_CURR, months AS bb_months, every AS bb_late_ratio_all, recent AS bb_late_ratio_last_6m,
       older AS bb_late_ratio_older, recent - older AS bb_late_trend, worst::INT AS bb_worst_status,
       abs(last_late)::BIGINT AS months_since_last_late_bb
FROM r
