-- Ordered codes of every applicant string value; null has code -1.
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
), d AS (SELECT DISTINCT column_name, value FROM u)
SELECT column_name, value, (CASE WHEN value IS NULL THEN -1 ELSE row_number() OVER (PARTITION BY column_name, value IS NULL ORDER BY value) - 1 END)::INTEGER AS code FROM d
