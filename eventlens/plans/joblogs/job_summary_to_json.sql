SELECT job_id,
       to_json({
           'project_id': CASE WHEN project_id IS NOT NULL THEN {'string': project_id} END,
           'job_id': {'string': job_id},
           'job_name': NULL,
           'job_status': CASE WHEN job_status IS NOT NULL THEN
               {'sample.JobStatus': {'timestamp_ms': job_status_ms, 'status': job_status}} END,
           'workflow_status': CASE WHEN workflow_status IS NOT NULL THEN
               {'sample.WorkflowStatus': {'timestamp_ms': workflow_status_ms,
                                          'status': workflow_status}} END
       })::VARCHAR AS json_text
FROM (${job_summary})
