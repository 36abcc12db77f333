-- Pairwise-complete Pearson correlations of twelve applicant columns.
SELECT 'TARGET' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'TARGET' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_CREDIT' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_ANNUITY' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_BIRTH' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_EMPLOYED' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_1' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_2' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'EXT_SOURCE_3' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'TARGET' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'AMT_INCOME_TOTAL' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'AMT_CREDIT' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'AMT_ANNUITY' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'AMT_GOODS_PRICE' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'DAYS_BIRTH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'DAYS_EMPLOYED' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'EXT_SOURCE_1' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'EXT_SOURCE_2' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'EXT_SOURCE_3' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'DAYS_ID_PUBLISH' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
UNION ALL
SELECT 'DAYS_REGISTRATION' AS col_a, 'DAYS_REGISTRATION' AS col_b, n::BIGINT AS n, (CASE WHEN n >= 2 THEN corr END)::DOUBLE AS corr FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)
