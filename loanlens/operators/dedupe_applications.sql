-- One applicant row per client key (copies are identical).
SELECT DISTINCT * FROM application
