-- How often DAYS_EMPLOYED is the 365243 sentinel, and statistics of the other values.
WITH v AS (SELECT DAYS_EMPLOYED::DOUBLE AS d FROM application WHERE DAYS_EMPLOYED IS NOT NULL AND DAYS_EMPLOYED <> 365243)
SELECT (SELECT count(*) FROM application WHERE DAYS_EMPLOYED = 365243)::BIGINT AS sentinel_count,
       (100.0 * (SELECT count(*) FROM application WHERE DAYS_EMPLOYED = 365243) / (SELECT count(*) FROM application))::DOUBLE AS sentinel_pct,
       count(d)::BIGINT AS count, avg(d) AS mean, stddev_samp(d) AS std, min(d) AS min,
       quantile_cont(d, 0.25) AS q25, quantile_cont(d, 0.5) AS q50, quantile_cont(d, 0.75) AS q75, max(d) AS max
FROM v
