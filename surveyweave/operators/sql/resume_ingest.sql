-- with: links catalogue citations manifest files
pa AS (
  SELECT DISTINCT m.FolderName FROM manifest m
  WHERE m.SubFolderName IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM lsf a WHERE a.area = 'archive' AND a.root = 'stata' AND a.name = m.SubFolderName || '.zip'
                      AND coalesce(starts_with(hex(a.head), '504B0304'), false))
)
-- select
SELECT m.FolderName,
       CASE WHEN EXISTS (SELECT 1 FROM file_listing l WHERE l.path = '/data/result_csv/' || m.FolderName || '.csv') THEN 'skip'
            WHEN m.FolderName IN (SELECT FolderName FROM pa) THEN 'fetch' ELSE 'process' END AS action,
       count(DISTINCT m.SubFolderName) AS n_files
FROM manifest m WHERE m.SubFolderName IS NOT NULL GROUP BY m.FolderName
