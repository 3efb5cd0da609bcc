-- with: links catalogue citations manifest files
SELECT f.FolderName,
       (SELECT count(*) FROM status s WHERE s.FolderName = f.FolderName AND s.format = 'stata') AS n_data_files,
       (SELECT count(*) FROM status s WHERE s.FolderName = f.FolderName AND s.format = 'stata' AND s.ok) AS n_readable
FROM (SELECT DISTINCT FolderName FROM lsf WHERE root = 'stata') f
WHERE NOT EXISTS (SELECT 1 FROM file_listing l WHERE l.path = '/data/result_csv/' || f.FolderName || '.csv')
