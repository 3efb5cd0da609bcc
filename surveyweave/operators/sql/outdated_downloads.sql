-- with: links catalogue citations manifest history
published AS (
  SELECT SurveyId, replace(FileName, 'DT.ZIP', 'FL.DTA') AS stata_file, CAST(max(FileDateLastModified) AS TIMESTAMP) AS reissued
  FROM history WHERE current GROUP BY ALL
),
downloads AS (
  SELECT SurveyId, replace(FileName, 'DT.ZIP', 'FL.DTA') AS stata_file,
         '/data/stata_files/' || FolderName || '/original_downloaded_zipfiles/' || SubFolderName || '.zip' AS stata_archive, min(url) AS url
  FROM manifest WHERE SubFolderName IS NOT NULL GROUP BY ALL
)
-- select
SELECT d.SurveyId, d.stata_file, d.stata_archive, CASE WHEN p.SurveyId IS NULL THEN 'withdrawn' ELSE 'reissued' END AS reason,
       CAST(l.modified_at AS TIMESTAMP) AS downloaded_at, p.reissued AS reissued_at, d.url
FROM downloads d JOIN file_listing l ON l.path = d.stata_archive AND starts_with(hex(l.head), '504B0304')
LEFT JOIN published p ON p.SurveyId = d.SurveyId AND p.stata_file = d.stata_file
WHERE p.SurveyId IS NULL OR p.reissued > CAST(l.modified_at AS TIMESTAMP)
