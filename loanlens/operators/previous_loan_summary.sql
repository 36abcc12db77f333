-- Earlier-loan count and approved / refused shares for every applicant.
WITH k AS (SELECT DISTINCT SK_ID_CURR FROM application WHERE SK_ID_CURR IS NOT NULL),
p AS (
  SELECT SK_ID_CURR, count(*) AS n,
         sum(CASE WHEN NAME_CONTRACT_STATUS = 'Approved' THEN 1 ELSE 0 END) AS a,
         sum(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1 ELSE 0 END) AS r
  FROM previous_application GROUP BY SK_ID_CURR
)
SELECT k.SK_ID_CURR, coalesce(p.n, 0)::BIGINT AS n_prev_loans,
       coalesce(p.a / p.n, 0.0)::DOUBLE AS prev_approved_ratio,
       coalesce(p.r / p.n, 0.0)::DOUBLE AS prev_refused_ratio
FROM k LEFT JOIN p ON p.SK_ID_CURR = k.SK_ID_CURR
