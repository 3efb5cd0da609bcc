SELECT path, regexp_extract(path, '[^/]*$', 0) AS name,
       CASE WHEN lower(path) LIKE '%doc' OR lower(path) LIKE '%pdf' THEN 'documentation' ELSE 'microdata' END AS kind,
       CASE WHEN lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.dta' THEN 'stata'
            WHEN lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%.sas7bdat' THEN 'sas'
            WHEN lower(regexp_extract(path, '[^/]*$', 0)) LIKE '%zip' THEN 'archive' END AS format
FROM file_listing
