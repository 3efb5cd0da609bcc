pend AS (
  SELECT DISTINCT FolderName FROM lsf f WHERE root = 'stata'
    AND NOT EXISTS (SELECT 1 FROM file_listing l WHERE l.path = '/data/result_csv/' || f.FolderName || '.csv')
),
linkable AS (
  SELECT FolderName, format FROM status GROUP BY FolderName, format HAVING count(*) FILTER (WHERE ok) >= 2
),
retry_folders AS (
  SELECT DISTINCT m.FolderName FROM manifest m
  WHERE m.FolderName IN (SELECT s.FolderName FROM status s WHERE s.format = 'stata' AND NOT s.ok AND s.FolderName IN (SELECT FolderName FROM pend))
)
