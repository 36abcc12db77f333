-- Repeated, orphaned and wrongly owned rows of every source table.
WITH applicants AS (SELECT SK_ID_CURR FROM application UNION SELECT SK_ID_CURR FROM application_test),
loans AS (SELECT SK_ID_PREV, min(SK_ID_CURR) AS owner FROM previous_application GROUP BY 1)
SELECT 'application' AS table_name, (SELECT count(*) FROM application) AS rows,
       (SELECT count(*) FROM application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application)) AS repeated_rows,
       0::BIGINT AS orphan_rows, 0::BIGINT AS owner_conflicts
UNION ALL
SELECT 'application_test' AS table_name, (SELECT count(*) FROM application_test) AS rows,
       (SELECT count(*) FROM application_test) - (SELECT count(*) FROM (SELECT DISTINCT * FROM application_test)) AS repeated_rows,
       0::BIGINT AS orphan_rows, 0::BIGINT AS owner_conflicts
UNION ALL
SELECT 'previous_application', (SELECT count(*) FROM previous_application),
       (SELECT count(*) FROM previous_application) - (SELECT count(*) FROM (SELECT DISTINCT * FROM previous_application)),
       (SELECT count(*) FROM previous_application h WHERE NOT EXISTS (SELECT 1 FROM applicants p WHERE p.SK_ID_CURR = h.SK_ID_CURR)),
       0::BIGINT
UNION ALL
SELECT 'bureau', (SELECT count(*) FROM bureau),
       (SELECT count(*) FROM bureau) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau)),
       (SELECT count(*) FROM bureau h WHERE NOT EXISTS (SELECT 1 FROM applicants p WHERE p.SK_ID_CURR = h.SK_ID_CURR)),
       0::BIGINT
UNION ALL
SELECT 'bureau_balance', (SELECT count(*) FROM bureau_balance),
       (SELECT count(*) FROM bureau_balance) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bureau_balance)),
       (SELECT count(*) FROM bureau_balance h WHERE NOT EXISTS (SELECT 1 FROM bureau p WHERE p.SK_ID_BUREAU = h.SK_ID_BUREAU)),
       0::BIGINT
UNION ALL
SELECT 'pos_cash', (SELECT count(*) FROM pos_cash),
       (SELECT count(*) FROM pos_cash) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_cash)),
       (SELECT count(*) FROM pos_cash h WHERE NOT EXISTS (SELECT 1 FROM loans p WHERE p.SK_ID_PREV = h.SK_ID_PREV)),
       (SELECT count(*) FROM pos_cash h JOIN loans USING (SK_ID_PREV) WHERE h.SK_ID_CURR IS DISTINCT FROM owner)
UNION ALL
SELECT 'installments', (SELECT count(*) FROM installments),
       (SELECT count(*) FROM installments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installments)),
       (SELECT count(*) FROM installments h WHERE NOT EXISTS (SELECT 1 FROM loans p WHERE p.SK_ID_PREV = h.SK_ID_PREV)),
       (SELECT count(*) FROM installments h JOIN loans USING (SK_ID_PREV) WHERE h.SK_ID_CURR IS DISTINCT FROM owner)
