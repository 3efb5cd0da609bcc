-- with: links catalogue citations manifest files
SELECT m.SurveyId, m.FileType, m.FolderName, m.SubFolderName,
       replace(replace(m.FileName, 'DT.ZIP', 'FL.DTA'), 'FL.DTA', 'FL.SAS7BDAT') AS FileName,
       replace(m.url, 'DT.zip', 'SD.zip') AS url,
       '/data/sas_files/' || m.FolderName || '/' || m.SubFolderName || '/microdata/' || replace(replace(m.FileName, 'DT.ZIP', 'FL.DTA'), 'FL.DTA', 'FL.SAS7BDAT') AS path
FROM manifest m
WHERE m.FolderName IN (
  SELECT s.FolderName FROM status s WHERE s.format = 'stata' AND NOT s.ok
    AND s.FolderName IN (SELECT DISTINCT FolderName FROM lsf WHERE root = 'stata')
    AND NOT EXISTS (SELECT 1 FROM file_listing l WHERE l.path = '/data/result_csv/' || s.FolderName || '.csv'))
