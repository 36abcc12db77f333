-- Count and percent of each label value and the negative-to-positive ratio.
WITH c AS (SELECT TARGET, count(*) AS n FROM application GROUP BY TARGET)
SELECT TARGET, n::BIGINT AS count, (100.0 * n / sum(n) OVER ())::DOUBLE AS pct,
       ((SELECT n FROM c WHERE TARGET = 0) / nullif((SELECT n FROM c WHERE TARGET = 1), 0))::DOUBLE AS neg_pos_ratio
FROM c
