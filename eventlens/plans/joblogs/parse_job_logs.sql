-- Each raw line as a message. Unlike the job, this cannot read an object followed by other text.
WITH lines AS (
    SELECT line_id,
           CASE WHEN json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT' THEN raw_line END AS object
    FROM job_log_lines
), members AS (
    -- Within a nested value's text, Spark spells characters beyond U+FFFF as two escapes.
    SELECT line_id, e.key,
           CASE WHEN e.type NOT IN ('OBJECT', 'ARRAY') THEN e.value ->> '$' ELSE list_reduce(
               regexp_extract_all(e.value, '[\x{10000}-\x{10FFFF}]'),
               lambda text, c: replace(text, c, printf(
                   '\u%X\u%X', 55232 + (unicode(c) >> 10), 56320 + (unicode(c) & 1023))),
               e.value::VARCHAR) END AS text
    FROM lines, json_each(object) e
    QUALIFY row_number() OVER (PARTITION BY line_id, e.key ORDER BY e.id DESC) = 1
), fields AS (
    SELECT line_id,
           max(text) FILTER (key = 'project_id') AS project_id,
           max(text) FILTER (key = 'job_id') AS job_id,
           max(text) FILTER (key = 'job_status') AS job_status,
           max(text) FILTER (key = 'timestamp_ms') AS time_text,
           max(text) FILTER (key = 'workflow_status') AS workflow_status,
           max(text) FILTER (key = 'create_workflow_job_request') AS create_workflow_job_request
    FROM members
    GROUP BY line_id
)
SELECT line_id, object IS NULL AS malformed, project_id, job_id, NULL::VARCHAR AS job_name,
       job_status,
       CASE WHEN regexp_full_match(time_text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(trunc(TRY_CAST(time_text AS DECIMAL(38, 15))) AS BIGINT) END
                AS timestamp_ms,
       workflow_status, create_workflow_job_request,
       create_workflow_job_request IS NOT NULL AS has_request
FROM lines LEFT JOIN fields USING (line_id)
