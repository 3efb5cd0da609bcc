-- with: links catalogue citations manifest files
SELECT FolderName, format, count(*) FILTER (WHERE ok) AS n_readable, count(*) FILTER (WHERE NOT ok) AS n_failed
FROM status GROUP BY FolderName, format HAVING count(*) FILTER (WHERE ok) >= 2
