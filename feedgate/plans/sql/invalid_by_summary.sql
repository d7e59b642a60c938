WITH entries AS (
    SELECT *, CASE WHEN json_valid(entry_text) THEN json_type(entry_text) = 'OBJECT' ELSE false END AS readable
    FROM reject_log
)
SELECT readable,
       CASE WHEN readable THEN json_extract_string(entry_text, '$.failureSummary') END AS failure_summary,
       count(*) AS entry_count,
       count(DISTINCT log_file) AS file_count
FROM entries
GROUP BY ALL
