-- with: citations
SELECT year, country, ISO, count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM resolved GROUP BY year, country, ISO
