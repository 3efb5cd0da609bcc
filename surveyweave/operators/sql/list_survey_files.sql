-- with: files
SELECT path, root, FolderName, CASE WHEN area IN ('microdata', 'documentation') THEN seg2 END AS SubFolderName, area, name FROM lsf
