-- with: links catalogue citations manifest files
SELECT FolderName, format, count(*) FILTER (WHERE NOT ok) AS n_failed, count(*) AS n_files
FROM status GROUP BY FolderName, format HAVING count(*) FILTER (WHERE NOT ok) > 0
