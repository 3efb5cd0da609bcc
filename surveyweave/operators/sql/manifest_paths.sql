-- with: links catalogue citations manifest
SELECT SurveyId, FileType, FolderName, SubFolderName, url,
       replace(FileName, 'DT.ZIP', 'FL.DTA') AS stata_file,
       '/data/stata_files/' || FolderName || '/original_downloaded_zipfiles/' || SubFolderName || '.zip' AS stata_archive,
       '/data/stata_files/' || FolderName || '/' || SubFolderName || '/microdata/' || replace(FileName, 'DT.ZIP', 'FL.DTA') AS stata_path,
       replace(url, 'DT.zip', 'SD.zip') AS sas_url,
       replace(replace(FileName, 'DT.ZIP', 'FL.DTA'), 'FL.DTA', 'FL.SAS7BDAT') AS sas_file,
       '/data/sas_files/' || FolderName || '/original_downloaded_zipfiles/' || SubFolderName || '.zip' AS sas_archive,
       '/data/sas_files/' || FolderName || '/' || SubFolderName || '/microdata/' || replace(replace(FileName, 'DT.ZIP', 'FL.DTA'), 'FL.DTA', 'FL.SAS7BDAT') AS sas_path
FROM manifest WHERE SubFolderName IS NOT NULL
