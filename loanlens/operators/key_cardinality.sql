-- Rows, distinct clients, distinct credits and rows per client in bureau.
SELECT count(*)::BIGINT AS rows, count(DISTINCT SK_ID_CURR)::BIGINT AS distinct_clients,
       count(DISTINCT SK_ID_BUREAU)::BIGINT AS distinct_credits,
       count(*) / nullif(count(DISTINCT SK_ID_CURR), 0) AS rows_per_client
FROM bureau
