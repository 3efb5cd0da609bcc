-- with: citations
SELECT submission_id, NOTE, country, year FROM classified WHERE status = 'cited'
