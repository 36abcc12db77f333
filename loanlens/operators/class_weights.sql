-- Distinct clients per class and the weight for positives (negatives / positives).
SELECT count(DISTINCT CASE WHEN TARGET = 0 THEN SK_ID_CURR END)::BIGINT AS negatives,
       count(DISTINCT CASE WHEN TARGET = 1 THEN SK_ID_CURR END)::BIGINT AS positives,
       (count(DISTINCT CASE WHEN TARGET = 0 THEN SK_ID_CURR END)
        / nullif(count(DISTINCT CASE WHEN TARGET = 1 THEN SK_ID_CURR END), 0))::DOUBLE AS pos_weight
FROM application
