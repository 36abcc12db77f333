-- Rows, columns, first ten column names and missing cells of every source table.
SELECT 'application' AS table_name, count(*)::BIGINT AS rows, 49::BIGINT AS columns, 'SK_ID_CURR, TARGET, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY' AS first_columns, (sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("TARGET" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CONTRACT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CODE_GENDER" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_OWN_CAR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_OWN_REALTY" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_CHILDREN" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_INCOME_TOTAL" IS NULL OR (CAST("AMT_INCOME_TOTAL" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT" IS NULL OR (CAST("AMT_CREDIT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_ANNUITY" IS NULL OR (CAST("AMT_ANNUITY" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_GOODS_PRICE" IS NULL OR (CAST("AMT_GOODS_PRICE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_TYPE_SUITE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_INCOME_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_EDUCATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_FAMILY_STATUS" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_HOUSING_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("REGION_POPULATION_RELATIVE" IS NULL OR (CAST("REGION_POPULATION_RELATIVE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_BIRTH" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_EMPLOYED" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_REGISTRATION" IS NULL OR (CAST("DAYS_REGISTRATION" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_ID_PUBLISH" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("OWN_CAR_AGE" IS NULL OR (CAST("OWN_CAR_AGE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_MOBIL" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("OCCUPATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_FAM_MEMBERS" IS NULL OR (CAST("CNT_FAM_MEMBERS" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("REGION_RATING_CLIENT" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("ORGANIZATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_1" IS NULL OR (CAST("EXT_SOURCE_1" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_2" IS NULL OR (CAST("EXT_SOURCE_2" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_3" IS NULL OR (CAST("EXT_SOURCE_3" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_AVG" IS NULL OR (CAST("APARTMENTS_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_MODE" IS NULL OR (CAST("APARTMENTS_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_MEDI" IS NULL OR (CAST("APARTMENTS_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_AVG" IS NULL OR (CAST("BASEMENTAREA_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_MODE" IS NULL OR (CAST("BASEMENTAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_MEDI" IS NULL OR (CAST("BASEMENTAREA_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_AVG" IS NULL OR (CAST("YEARS_BUILD_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_MODE" IS NULL OR (CAST("YEARS_BUILD_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_MEDI" IS NULL OR (CAST("YEARS_BUILD_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_AVG" IS NULL OR (CAST("FLOORSMAX_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_MODE" IS NULL OR (CAST("FLOORSMAX_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_MEDI" IS NULL OR (CAST("FLOORSMAX_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FONDKAPREMONT_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("HOUSETYPE_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("TOTALAREA_MODE" IS NULL OR (CAST("TOTALAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("WALLSMATERIAL_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EMERGENCYSTATE_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_LAST_PHONE_CHANGE" IS NULL OR (CAST("DAYS_LAST_PHONE_CHANGE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL OR (CAST("AMT_REQ_CREDIT_BUREAU_YEAR" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM application
UNION ALL
SELECT 'application_test' AS table_name, count(*)::BIGINT AS rows, 48::BIGINT AS columns, 'SK_ID_CURR, NAME_CONTRACT_TYPE, CODE_GENDER, FLAG_OWN_CAR, FLAG_OWN_REALTY, CNT_CHILDREN, AMT_INCOME_TOTAL, AMT_CREDIT, AMT_ANNUITY, AMT_GOODS_PRICE' AS first_columns, (sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CONTRACT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CODE_GENDER" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_OWN_CAR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_OWN_REALTY" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_CHILDREN" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_INCOME_TOTAL" IS NULL OR (CAST("AMT_INCOME_TOTAL" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT" IS NULL OR (CAST("AMT_CREDIT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_ANNUITY" IS NULL OR (CAST("AMT_ANNUITY" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_GOODS_PRICE" IS NULL OR (CAST("AMT_GOODS_PRICE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_TYPE_SUITE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_INCOME_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_EDUCATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_FAMILY_STATUS" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_HOUSING_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("REGION_POPULATION_RELATIVE" IS NULL OR (CAST("REGION_POPULATION_RELATIVE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_BIRTH" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_EMPLOYED" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_REGISTRATION" IS NULL OR (CAST("DAYS_REGISTRATION" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_ID_PUBLISH" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("OWN_CAR_AGE" IS NULL OR (CAST("OWN_CAR_AGE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLAG_MOBIL" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("OCCUPATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_FAM_MEMBERS" IS NULL OR (CAST("CNT_FAM_MEMBERS" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("REGION_RATING_CLIENT" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("ORGANIZATION_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_1" IS NULL OR (CAST("EXT_SOURCE_1" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_2" IS NULL OR (CAST("EXT_SOURCE_2" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EXT_SOURCE_3" IS NULL OR (CAST("EXT_SOURCE_3" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_AVG" IS NULL OR (CAST("APARTMENTS_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_MODE" IS NULL OR (CAST("APARTMENTS_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("APARTMENTS_MEDI" IS NULL OR (CAST("APARTMENTS_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_AVG" IS NULL OR (CAST("BASEMENTAREA_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_MODE" IS NULL OR (CAST("BASEMENTAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("BASEMENTAREA_MEDI" IS NULL OR (CAST("BASEMENTAREA_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_AVG" IS NULL OR (CAST("YEARS_BUILD_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_MODE" IS NULL OR (CAST("YEARS_BUILD_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("YEARS_BUILD_MEDI" IS NULL OR (CAST("YEARS_BUILD_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_AVG" IS NULL OR (CAST("FLOORSMAX_AVG" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_MODE" IS NULL OR (CAST("FLOORSMAX_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FLOORSMAX_MEDI" IS NULL OR (CAST("FLOORSMAX_MEDI" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("FONDKAPREMONT_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("HOUSETYPE_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("TOTALAREA_MODE" IS NULL OR (CAST("TOTALAREA_MODE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("WALLSMATERIAL_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("EMERGENCYSTATE_MODE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_LAST_PHONE_CHANGE" IS NULL OR (CAST("DAYS_LAST_PHONE_CHANGE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_REQ_CREDIT_BUREAU_YEAR" IS NULL OR (CAST("AMT_REQ_CREDIT_BUREAU_YEAR" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM application_test
UNION ALL
SELECT 'previous_application' AS table_name, count(*)::BIGINT AS rows, 17::BIGINT AS columns, 'SK_ID_PREV, SK_ID_CURR, NAME_CONTRACT_TYPE, AMT_ANNUITY, AMT_APPLICATION, AMT_CREDIT, AMT_DOWN_PAYMENT, AMT_GOODS_PRICE, WEEKDAY_APPR_PROCESS_START, NAME_CONTRACT_STATUS' AS first_columns, (sum(CASE WHEN ("SK_ID_PREV" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CONTRACT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_ANNUITY" IS NULL OR (CAST("AMT_ANNUITY" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_APPLICATION" IS NULL OR (CAST("AMT_APPLICATION" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT" IS NULL OR (CAST("AMT_CREDIT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_DOWN_PAYMENT" IS NULL OR (CAST("AMT_DOWN_PAYMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_GOODS_PRICE" IS NULL OR (CAST("AMT_GOODS_PRICE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("WEEKDAY_APPR_PROCESS_START" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CONTRACT_STATUS" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_DECISION" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_PAYMENT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CODE_REJECT_REASON" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CLIENT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_PAYMENT" IS NULL OR (CAST("CNT_PAYMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_FIRST_DUE" IS NULL OR (CAST("DAYS_FIRST_DUE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_TERMINATION" IS NULL OR (CAST("DAYS_TERMINATION" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM previous_application
UNION ALL
SELECT 'bureau' AS table_name, count(*)::BIGINT AS rows, 17::BIGINT AS columns, 'SK_ID_CURR, SK_ID_BUREAU, CREDIT_ACTIVE, CREDIT_CURRENCY, DAYS_CREDIT, CREDIT_DAY_OVERDUE, DAYS_CREDIT_ENDDATE, DAYS_ENDDATE_FACT, AMT_CREDIT_MAX_OVERDUE, CNT_CREDIT_PROLONG' AS first_columns, (sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_ID_BUREAU" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CREDIT_ACTIVE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CREDIT_CURRENCY" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_CREDIT" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CREDIT_DAY_OVERDUE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_CREDIT_ENDDATE" IS NULL OR (CAST("DAYS_CREDIT_ENDDATE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_ENDDATE_FACT" IS NULL OR (CAST("DAYS_ENDDATE_FACT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT_MAX_OVERDUE" IS NULL OR (CAST("AMT_CREDIT_MAX_OVERDUE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_CREDIT_PROLONG" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT_SUM" IS NULL OR (CAST("AMT_CREDIT_SUM" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT_SUM_DEBT" IS NULL OR (CAST("AMT_CREDIT_SUM_DEBT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT_SUM_LIMIT" IS NULL OR (CAST("AMT_CREDIT_SUM_LIMIT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_CREDIT_SUM_OVERDUE" IS NULL OR (CAST("AMT_CREDIT_SUM_OVERDUE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CREDIT_TYPE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_CREDIT_UPDATE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_ANNUITY" IS NULL OR (CAST("AMT_ANNUITY" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM bureau
UNION ALL
SELECT 'bureau_balance' AS table_name, count(*)::BIGINT AS rows, 3::BIGINT AS columns, 'SK_ID_BUREAU, MONTHS_BALANCE, STATUS' AS first_columns, (sum(CASE WHEN ("SK_ID_BUREAU" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("MONTHS_BALANCE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("STATUS" IS NULL) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM bureau_balance
UNION ALL
SELECT 'pos_cash' AS table_name, count(*)::BIGINT AS rows, 8::BIGINT AS columns, 'SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, CNT_INSTALMENT, CNT_INSTALMENT_FUTURE, NAME_CONTRACT_STATUS, SK_DPD, SK_DPD_DEF' AS first_columns, (sum(CASE WHEN ("SK_ID_PREV" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("MONTHS_BALANCE" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_INSTALMENT" IS NULL OR (CAST("CNT_INSTALMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("CNT_INSTALMENT_FUTURE" IS NULL OR (CAST("CNT_INSTALMENT_FUTURE" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NAME_CONTRACT_STATUS" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_DPD" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_DPD_DEF" IS NULL) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM pos_cash
UNION ALL
SELECT 'installments' AS table_name, count(*)::BIGINT AS rows, 8::BIGINT AS columns, 'SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, DAYS_ENTRY_PAYMENT, AMT_INSTALMENT, AMT_PAYMENT' AS first_columns, (sum(CASE WHEN ("SK_ID_PREV" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("SK_ID_CURR" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NUM_INSTALMENT_VERSION" IS NULL OR (CAST("NUM_INSTALMENT_VERSION" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("NUM_INSTALMENT_NUMBER" IS NULL) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_INSTALMENT" IS NULL OR (CAST("DAYS_INSTALMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("DAYS_ENTRY_PAYMENT" IS NULL OR (CAST("DAYS_ENTRY_PAYMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_INSTALMENT" IS NULL OR (CAST("AMT_INSTALMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END) + sum(CASE WHEN ("AMT_PAYMENT" IS NULL OR (CAST("AMT_PAYMENT" AS VARCHAR) LIKE '%nan')) THEN 1 ELSE 0 END))::BIGINT AS missing_cells FROM installments
