-- with: links catalogue citations manifest files
SELECT m.SurveyId, m.FolderName, m.SubFolderName, m.url,
       '/data/stata_files/' || m.FolderName || '/original_downloaded_zipfiles/' || m.SubFolderName || '.zip' AS stata_archive,
       CASE WHEN NOT EXISTS (SELECT 1 FROM file_listing l WHERE starts_with(l.path, '/data/stata_files/')
                               AND regexp_extract(l.path, '[^/]*$', 0) = m.SubFolderName || '.zip') THEN 'missing'
            ELSE 'bad_archive' END AS reason
FROM manifest m
WHERE m.SubFolderName IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lsf a WHERE a.area = 'archive' AND a.root = 'stata' AND a.name = m.SubFolderName || '.zip'
                    AND coalesce(starts_with(hex(a.head), '504B0304'), false))
