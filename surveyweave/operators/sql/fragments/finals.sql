sas_folders AS (
  SELECT DISTINCT FolderName FROM rm WHERE format = 'sas' AND FolderName IN (SELECT FolderName FROM retry_folders)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'sas')
),
stata_folders AS (
  SELECT DISTINCT FolderName FROM rm WHERE format = 'stata' AND FolderName IN (SELECT FolderName FROM pend)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'stata')
    AND FolderName NOT IN (SELECT FolderName FROM sas_folders)
),
chosen AS (
  SELECT * FROM decodable d
  WHERE (d.format = 'sas' AND d.FolderName IN (SELECT FolderName FROM sas_folders))
     OR (d.format = 'stata' AND d.FolderName IN (SELECT FolderName FROM stata_folders))
)
