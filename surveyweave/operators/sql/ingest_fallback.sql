-- with: links catalogue citations manifest files modules runs
-- after: link
linkin AS (
  SELECT * FROM rm WHERE format = 'sas' AND FolderName IN (SELECT FolderName FROM retry_folders)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'sas')
)
-- select
SELECT * FROM linked
