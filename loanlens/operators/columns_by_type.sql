-- Applicant columns as categorical or numeric, with the count of each kind.
WITH c AS (SELECT column_name, CASE WHEN data_type = 'VARCHAR' THEN 'categorical' ELSE 'numeric' END AS kind
  FROM information_schema.columns WHERE table_name = 'application')
SELECT column_name, kind, (count(*) OVER (PARTITION BY kind))::BIGINT AS kind_count FROM c
