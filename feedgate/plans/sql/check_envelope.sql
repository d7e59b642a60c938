-- with: changes
SELECT msg_id, table_name, metadata_ok,
       coalesce(data_type IN ('mysql', 'oracle', 'sqlserver'), false) AS source_ok,
       after_image IS NOT NULL AS structure_ok
FROM changes
WHERE malformed IS NULL
