-- Type and count of present values of each applicant column.
SELECT 'SK_ID_CURR' AS column_name, 1::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'TARGET' AS column_name, 2::INTEGER AS position, 'int' AS data_type, sum(CASE WHEN ("TARGET" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_CONTRACT_TYPE' AS column_name, 3::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_CONTRACT_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'CODE_GENDER' AS column_name, 4::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("CODE_GENDER" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, 5::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("FLAG_OWN_CAR" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, 6::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("FLAG_OWN_REALTY" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'CNT_CHILDREN' AS column_name, 7::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("CNT_CHILDREN" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'AMT_INCOME_TOTAL' AS column_name, 8::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("AMT_INCOME_TOTAL" IS NULL OR (CAST("AMT_INCOME_TOTAL" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'AMT_CREDIT' AS column_name, 9::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("AMT_CREDIT" IS NULL OR (CAST("AMT_CREDIT" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'AMT_ANNUITY' AS column_name, 10::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("AMT_ANNUITY" IS NULL OR (CAST("AMT_ANNUITY" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'AMT_GOODS_PRICE' AS column_name, 11::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("AMT_GOODS_PRICE" IS NULL OR (CAST("AMT_GOODS_PRICE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, 12::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_TYPE_SUITE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, 13::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_INCOME_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, 14::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_EDUCATION_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, 15::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_FAMILY_STATUS" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, 16::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("NAME_HOUSING_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'REGION_POPULATION_RELATIVE' AS column_name, 17::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("REGION_POPULATION_RELATIVE" IS NULL OR (CAST("REGION_POPULATION_RELATIVE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'DAYS_BIRTH' AS column_name, 18::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("DAYS_BIRTH" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'DAYS_EMPLOYED' AS column_name, 19::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("DAYS_EMPLOYED" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'DAYS_REGISTRATION' AS column_name, 20::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("DAYS_REGISTRATION" IS NULL OR (CAST("DAYS_REGISTRATION" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'DAYS_ID_PUBLISH' AS column_name, 21::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("DAYS_ID_PUBLISH" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'OWN_CAR_AGE' AS column_name, 22::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("OWN_CAR_AGE" IS NULL OR (CAST("OWN_CAR_AGE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLAG_MOBIL' AS column_name, 23::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("FLAG_MOBIL" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, 24::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("OCCUPATION_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'CNT_FAM_MEMBERS' AS column_name, 25::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("CNT_FAM_MEMBERS" IS NULL OR (CAST("CNT_FAM_MEMBERS" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'REGION_RATING_CLIENT' AS column_name, 26::INTEGER AS position, 'bigint' AS data_type, sum(CASE WHEN ("REGION_RATING_CLIENT" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, 27::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("ORGANIZATION_TYPE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_1' AS column_name, 28::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("EXT_SOURCE_1" IS NULL OR (CAST("EXT_SOURCE_1" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_2' AS column_name, 29::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("EXT_SOURCE_2" IS NULL OR (CAST("EXT_SOURCE_2" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'EXT_SOURCE_3' AS column_name, 30::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("EXT_SOURCE_3" IS NULL OR (CAST("EXT_SOURCE_3" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'APARTMENTS_AVG' AS column_name, 31::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("APARTMENTS_AVG" IS NULL OR (CAST("APARTMENTS_AVG" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MODE' AS column_name, 32::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("APARTMENTS_MODE" IS NULL OR (CAST("APARTMENTS_MODE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'APARTMENTS_MEDI' AS column_name, 33::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("APARTMENTS_MEDI" IS NULL OR (CAST("APARTMENTS_MEDI" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_AVG' AS column_name, 34::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("BASEMENTAREA_AVG" IS NULL OR (CAST("BASEMENTAREA_AVG" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MODE' AS column_name, 35::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("BASEMENTAREA_MODE" IS NULL OR (CAST("BASEMENTAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'BASEMENTAREA_MEDI' AS column_name, 36::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("BASEMENTAREA_MEDI" IS NULL OR (CAST("BASEMENTAREA_MEDI" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_AVG' AS column_name, 37::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("YEARS_BUILD_AVG" IS NULL OR (CAST("YEARS_BUILD_AVG" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MODE' AS column_name, 38::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("YEARS_BUILD_MODE" IS NULL OR (CAST("YEARS_BUILD_MODE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'YEARS_BUILD_MEDI' AS column_name, 39::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("YEARS_BUILD_MEDI" IS NULL OR (CAST("YEARS_BUILD_MEDI" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_AVG' AS column_name, 40::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("FLOORSMAX_AVG" IS NULL OR (CAST("FLOORSMAX_AVG" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MODE' AS column_name, 41::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("FLOORSMAX_MODE" IS NULL OR (CAST("FLOORSMAX_MODE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FLOORSMAX_MEDI' AS column_name, 42::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("FLOORSMAX_MEDI" IS NULL OR (CAST("FLOORSMAX_MEDI" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'FONDKAPREMONT_MODE' AS column_name, 43::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("FONDKAPREMONT_MODE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'HOUSETYPE_MODE' AS column_name, 44::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("HOUSETYPE_MODE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'TOTALAREA_MODE' AS column_name, 45::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("TOTALAREA_MODE" IS NULL OR (CAST("TOTALAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS column_name, 46::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("WALLSMATERIAL_MODE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS column_name, 47::INTEGER AS position, 'string' AS data_type, sum(CASE WHEN ("EMERGENCYSTATE_MODE" IS NULL) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'DAYS_LAST_PHONE_CHANGE' AS column_name, 48::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("DAYS_LAST_PHONE_CHANGE" IS NULL OR (CAST("DAYS_LAST_PHONE_CHANGE" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
UNION ALL
SELECT 'AMT_REQ_CREDIT_BUREAU_YEAR' AS column_name, 49::INTEGER AS position, 'double' AS data_type, sum(CASE WHEN ("AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL OR (CAST("AMT_REQ_CREDIT_BUREAU_YEAR" AS VARCHAR) LIKE '%nan')) THEN 0 ELSE 1 END)::BIGINT AS non_missing FROM application
