-- with: citations
SELECT submission_id, NOTE, reason FROM classified WHERE status = 'rejected'
