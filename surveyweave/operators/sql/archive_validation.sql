-- with: files
SELECT path, root, FolderName, name, length, head, coalesce(starts_with(hex(head), '504B0304'), false) AS ok,
       CASE WHEN coalesce(starts_with(hex(head), '504B0304'), false) THEN NULL
            WHEN lower(CAST(head AS VARCHAR)) LIKE '<!doctype html%' OR lower(CAST(head AS VARCHAR)) LIKE '<html%' THEN 'html_page'
            ELSE 'not_zip' END AS reason
FROM lsf WHERE area = 'archive'
