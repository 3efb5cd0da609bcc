-- with: citations
SELECT submission_id, country, year, ISO FROM resolved
