-- with: citations
SELECT s.submission_id, count(*) AS n_copies,
       CASE WHEN bool_or(s.status = 'rejected') THEN 'rejected' WHEN bool_or(s.status = 'cited') THEN 'cited' ELSE 'other_source' END AS status,
       coalesce(bool_or(s.status = 'cited' AND r.ISO IS NOT NULL), false) AND NOT bool_or(s.status = 'rejected') AS resolved
FROM classified s
LEFT JOIN (SELECT DISTINCT submission_id, ISO FROM resolved WHERE ISO IS NOT NULL) r ON r.submission_id = s.submission_id
GROUP BY s.submission_id
