-- with: links catalogue citations manifest files modules runs finals
rows_read AS (
  SELECT 'Household Member Recode' AS module, source_file FROM household_members
  UNION ALL SELECT 'Individual Recode', source_file FROM women_records
  UNION ALL SELECT 'Men''s Recode', source_file FROM men_records
),
known AS (
  SELECT name, min(FolderName) AS FolderName, bool_or(ok) AS ok, min(format) AS format FROM resolved_files WHERE matched GROUP BY name
),
used AS (SELECT DISTINCT FolderName, format FROM chosen),
accounts AS (
  SELECT r.module, r.source_file, k.FolderName, count(*) AS n_read,
         CASE WHEN k.name IS NULL THEN 'unknown_file' WHEN NOT k.ok THEN 'unreadable'
              WHEN k.FolderName NOT IN (SELECT FolderName FROM pend) THEN 'done_before'
              WHEN u.FolderName IS NULL THEN 'not_linked' WHEN u.format <> k.format THEN 'other_format' END AS reason
  FROM rows_read r LEFT JOIN known k ON k.name = r.source_file LEFT JOIN used u ON u.FolderName = k.FolderName
  GROUP BY r.module, r.source_file, k.name, k.FolderName, k.ok, k.format, u.FolderName, u.format
)
-- select
SELECT module, source_file, FolderName, n_read, CASE WHEN reason IS NULL THEN n_read ELSE 0 END AS n_linked, reason FROM accounts
