-- with: links catalogue citations manifest files modules runs
-- after: link
linkin AS (
  SELECT * FROM rm
  WHERE (format = 'sas' AND FolderName IN (SELECT FolderName FROM retry_folders)
         AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'sas'))
     OR (format = 'stata' AND FolderName IN (SELECT FolderName FROM pend)
         AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'stata')
         AND FolderName NOT IN (
           SELECT FolderName FROM rm r WHERE r.format = 'sas' AND r.FolderName IN (SELECT FolderName FROM retry_folders)
             AND r.FolderName IN (SELECT FolderName FROM linkable WHERE format = 'sas')))
)
-- select
SELECT * FROM linked
