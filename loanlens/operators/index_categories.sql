-- Category indexes learnt on applicants, applied to new applicants; unseen or null get k.
WITH u AS (
SELECT 'NAME_CONTRACT_TYPE' AS column_name, "NAME_CONTRACT_TYPE" AS value FROM application
UNION ALL
SELECT 'CODE_GENDER' AS column_name, "CODE_GENDER" AS value FROM application
UNION ALL
SELECT 'FLAG_OWN_CAR' AS column_name, "FLAG_OWN_CAR" AS value FROM application
UNION ALL
SELECT 'FLAG_OWN_REALTY' AS column_name, "FLAG_OWN_REALTY" AS value FROM application
UNION ALL
SELECT 'NAME_TYPE_SUITE' AS column_name, "NAME_TYPE_SUITE" AS value FROM application
UNION ALL
SELECT 'NAME_INCOME_TYPE' AS column_name, "NAME_INCOME_TYPE" AS value FROM application
UNION ALL
SELECT 'NAME_EDUCATION_TYPE' AS column_name, "NAME_EDUCATION_TYPE" AS value FROM application
UNION ALL
SELECT 'NAME_FAMILY_STATUS' AS column_name, "NAME_FAMILY_STATUS" AS value FROM application
UNION ALL
SELECT 'NAME_HOUSING_TYPE' AS column_name, "NAME_HOUSING_TYPE" AS value FROM application
UNION ALL
SELECT 'OCCUPATION_TYPE' AS column_name, "OCCUPATION_TYPE" AS value FROM application
UNION ALL
SELECT 'ORGANIZATION_TYPE' AS column_name, "ORGANIZATION_TYPE" AS value FROM application
UNION ALL
SELECT 'FONDKAPREMONT_MODE' AS column_name, "FONDKAPREMONT_MODE" AS value FROM application
UNION ALL
SELECT 'HOUSETYPE_MODE' AS column_name, "HOUSETYPE_MODE" AS value FROM application
UNION ALL
SELECT 'WALLSMATERIAL_MODE' AS column_name, "WALLSMATERIAL_MODE" AS value FROM application
UNION ALL
SELECT 'EMERGENCYSTATE_MODE' AS column_name, "EMERGENCYSTATE_MODE" AS value FROM application
), d AS (SELECT DISTINCT column_name, value FROM u WHERE value IS NOT NULL),
codes AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS code FROM d),
k AS (SELECT column_name, count(*) AS k FROM d GROUP BY column_name),
t AS (
SELECT SK_ID_CURR, 'NAME_CONTRACT_TYPE' AS column_name, "NAME_CONTRACT_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'CODE_GENDER' AS column_name, "CODE_GENDER" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'FLAG_OWN_CAR' AS column_name, "FLAG_OWN_CAR" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'FLAG_OWN_REALTY' AS column_name, "FLAG_OWN_REALTY" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'NAME_TYPE_SUITE' AS column_name, "NAME_TYPE_SUITE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'NAME_INCOME_TYPE' AS column_name, "NAME_INCOME_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'NAME_EDUCATION_TYPE' AS column_name, "NAME_EDUCATION_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'NAME_FAMILY_STATUS' AS column_name, "NAME_FAMILY_STATUS" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'NAME_HOUSING_TYPE' AS column_name, "NAME_HOUSING_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'OCCUPATION_TYPE' AS column_name, "OCCUPATION_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'ORGANIZATION_TYPE' AS column_name, "ORGANIZATION_TYPE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'FONDKAPREMONT_MODE' AS column_name, "FONDKAPREMONT_MODE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'HOUSETYPE_MODE' AS column_name, "HOUSETYPE_MODE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'WALLSMATERIAL_MODE' AS column_name, "WALLSMATERIAL_MODE" AS value FROM application_test
UNION ALL
SELECT SK_ID_CURR, 'EMERGENCYSTATE_MODE' AS column_name, "EMERGENCYSTATE_MODE" AS value FROM application_test
)
SELECT t.SK_ID_CURR, t.column_name, t.value, coalesce(codes.code, coalesce(k.k, 0))::INTEGER AS index
FROM t LEFT JOIN codes ON codes.column_name = t.column_name AND codes.value = t.value
LEFT JOIN k ON k.column_name = t.column_name
