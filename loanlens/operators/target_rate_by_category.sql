-- Default rate, count and defaults per value of five applicant categories.
WITH u AS (
  UNPIVOT (SELECT TARGET, CODE_GENDER, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE
           FROM application)
  ON CODE_GENDER, NAME_EDUCATION_TYPE, NAME_INCOME_TYPE, NAME_FAMILY_STATUS, OCCUPATION_TYPE
  INTO NAME variable VALUE value
)
SELECT variable, value, count(*)::BIGINT AS count, sum(TARGET)::BIGINT AS defaults,
       (sum(TARGET) / count(*))::DOUBLE AS rate, (SELECT avg(TARGET) FROM application)::DOUBLE AS overall_rate
FROM u GROUP BY variable, value
