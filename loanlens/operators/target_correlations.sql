-- Correlation of each numeric applicant column with the label, ranked.
WITH r AS (
SELECT 'CNT_CHILDREN' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("CNT_CHILDREN"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "CNT_CHILDREN"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_INCOME_TOTAL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_INCOME_TOTAL"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_CREDIT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_CREDIT"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_ANNUITY"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_ANNUITY"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_GOODS_PRICE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_GOODS_PRICE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("REGION_POPULATION_RELATIVE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "REGION_POPULATION_RELATIVE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_BIRTH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_BIRTH"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_EMPLOYED"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_EMPLOYED"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_REGISTRATION"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_REGISTRATION"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_ID_PUBLISH"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_ID_PUBLISH"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("OWN_CAR_AGE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "OWN_CAR_AGE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("FLAG_MOBIL"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "FLAG_MOBIL"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("CNT_FAM_MEMBERS"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "CNT_FAM_MEMBERS"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("REGION_RATING_CLIENT"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "REGION_RATING_CLIENT"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_1"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_1"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_2"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_2"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("EXT_SOURCE_3"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "EXT_SOURCE_3"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("APARTMENTS_AVG"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "APARTMENTS_AVG"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'APARTMENTS_MODE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("APARTMENTS_MODE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "APARTMENTS_MODE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'APARTMENTS_MEDI' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("APARTMENTS_MEDI"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "APARTMENTS_MEDI"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("BASEMENTAREA_AVG"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "BASEMENTAREA_AVG"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("BASEMENTAREA_MODE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "BASEMENTAREA_MODE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("BASEMENTAREA_MEDI"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "BASEMENTAREA_MEDI"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("YEARS_BUILD_AVG"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "YEARS_BUILD_AVG"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("YEARS_BUILD_MODE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "YEARS_BUILD_MODE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("YEARS_BUILD_MEDI"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "YEARS_BUILD_MEDI"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'FLOORSMAX_AVG' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("FLOORSMAX_AVG"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "FLOORSMAX_AVG"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'FLOORSMAX_MODE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("FLOORSMAX_MODE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "FLOORSMAX_MODE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("FLOORSMAX_MEDI"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "FLOORSMAX_MEDI"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'TOTALAREA_MODE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("TOTALAREA_MODE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TOTALAREA_MODE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("DAYS_LAST_PHONE_CHANGE"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "DAYS_LAST_PHONE_CHANGE"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, (SELECT CASE WHEN n >= 2 THEN corr END FROM (SELECT count(*) AS n, covar_samp(x, y) / nullif(stddev_samp(x) * stddev_samp(y), 0) AS corr FROM (SELECT CASE WHEN (CAST("AMT_REQ_CREDIT_BUREAU_YEAR"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "AMT_REQ_CREDIT_BUREAU_YEAR"::DOUBLE END AS x, CASE WHEN (CAST("TARGET"::DOUBLE AS VARCHAR) LIKE '%nan') THEN NULL ELSE "TARGET"::DOUBLE END AS y FROM application) q WHERE x IS NOT NULL AND y IS NOT NULL)) AS corr
)
SELECT row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name)::INTEGER AS rank, column_name, corr::DOUBLE AS corr FROM r
