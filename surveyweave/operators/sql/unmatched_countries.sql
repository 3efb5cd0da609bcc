-- with: citations
SELECT country, count(*) AS n_rows, count(DISTINCT submission_id) AS n_submissions,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM resolved WHERE ISO IS NULL GROUP BY country
