strict_json AS (
    -- DuckDB also takes NaN, Infinity and trailing commas, so those are looked for outside the strings.
    SELECT *,
           CASE WHEN json_valid(msg_value)
                 AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
                THEN CAST(msg_value AS JSON) END AS whole,
           -- Of a key that is given twice, DuckDB reads the first and the checker the last.
           CASE WHEN len(list_filter(json_keys(whole), lambda name: name = 'data')) > 1
                THEN json_object('data', json_extract(whole, '$.*')[-list_position(list_reverse(json_keys(whole)), 'data')])
                ELSE whole END AS doc
    FROM cdc_messages
),
shaped AS (
    SELECT *,
           CASE WHEN doc IS NULL OR json_type(doc) NOT IN ('OBJECT', 'NULL') THEN 'system'
                WHEN coalesce(CAST(json_extract(doc, '$.data') AS VARCHAR), 'null') IN ('null', '[]') THEN 'parse'
                WHEN json_type(doc, '$.data[0]') IS DISTINCT FROM 'OBJECT' THEN 'system'
                WHEN NOT list_has_all(['OBJECT', 'NULL'], flatten([
                    json_type(doc, '$.data[*]'),
                    json_type(doc, '$.data[*].allfields'),
                    json_type(doc, '$.data[*].allfields.afterData'),
                    json_type(doc, '$.data[*].allfields.afterData.*'),
                    json_type(doc, '$.data[*].allfields.after_data'),
                    json_type(doc, '$.data[*].allfields.after_data.*'),
                    json_type(doc, '$.data[*].allfields.beforeData'),
                    json_type(doc, '$.data[*].allfields.beforeData.*'),
                    json_type(doc, '$.data[*].allfields.before_data'),
                    json_type(doc, '$.data[*].allfields.before_data.*')
                ])) THEN 'system' END AS malformed,
           CASE WHEN malformed IS NULL THEN json_extract(doc, '$.data[0]') END AS first_record
    FROM strict_json
),
records AS MATERIALIZED (
    SELECT * EXCLUDE (whole, doc, first_record),
           json_array_length(doc, '$.data') AS record_count,
           json_extract_string(first_record, '$.databasename') AS database_name,
           json_extract_string(first_record, '$.tablename') AS table_name,
           json_extract_string(first_record, '$.opcode') AS opcode,
           json_extract_string(first_record, '$.type') AS data_type,
           json_extract_string(first_record, '$.timestamp') AS record_timestamp,
           json_extract_string(first_record, '$.pos') AS pos,
           json_extract_string(first_record, '$.keyfields') AS key_fields,
           coalesce(json_extract_string(first_record, '$.allfields.afterData'),
                    json_extract_string(first_record, '$.allfields.after_data')) AS after_image,
           coalesce(json_extract_string(first_record, '$.allfields.beforeData'),
                    json_extract_string(first_record, '$.allfields.before_data')) AS before_image
    FROM shaped
),
raw_cells AS (
    SELECT msg_id, side, unnest(json_keys(image)) AS field_name, unnest(json_extract(image, '$.*')) AS cell
    FROM (SELECT msg_id, unnest(['after', 'before']) AS side, unnest([after_image, before_image]) AS image FROM records)
),
cells AS MATERIALIZED (
    SELECT msg_id,
           side,
           field_name,
           -- Very large and very small fractions are written like 1.5E7.
           CASE WHEN abs(fraction) >= 1e7 OR (abs(fraction) < 1e-3 AND fraction <> 0)
                THEN if(fraction < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || CAST(split_part(printf('%.14e', fraction), 'e', 2) AS INTEGER)
                ELSE written END AS field_value
    FROM (SELECT *,
                 json_extract_string(cell, '$.value') AS written,
                 CASE WHEN json_type(cell, '$.value') = 'DOUBLE' AND regexp_matches(written, '[.eE]')
                      THEN CAST(written AS DOUBLE) END AS fraction,
                 trim(regexp_replace(written, '[eE].*|[-.]', '', 'g'), '0') AS digits
          FROM raw_cells)
),
after_values AS (
    SELECT msg_id, field_name, field_value,
           regexp_replace(field_value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS trimmed
    FROM cells
    WHERE side = 'after'
),
changes AS (
    SELECT records.*,
           coalesce(list_bool_and([regexp_matches(coalesce(name, ''), '[^\pZ\t-\r\x1c-\x1f]|[\xa0\x{2007}\x{202f}]')
                                   FOR name IN [database_name, table_name]])
                    AND opcode IN ('I', 'U', 'D'), false) AS metadata_ok,
           CASE WHEN trimmed <> '' THEN field_value END AS row_key,
           CASE WHEN regexp_full_match(record_timestamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
                THEN TRY_CAST(record_timestamp AS TIMESTAMP) END AS event_time,
           coalesce(event_time, received_at) AS changed_at
    FROM records
    LEFT JOIN after_values ON after_values.msg_id = records.msg_id AND field_name = key_fields
)
