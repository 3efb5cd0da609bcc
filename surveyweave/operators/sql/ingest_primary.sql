-- with: links catalogue citations manifest files modules runs
-- after: link
linkin AS (
  SELECT * FROM rm WHERE format = 'stata' AND FolderName IN (SELECT FolderName FROM pend)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'stata')
)
-- select
SELECT * FROM linked
