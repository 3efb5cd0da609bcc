-- with: links catalogue citations manifest files modules
SELECT SURVEY, FolderName, format, module, n_rows, n_keys, n_files,
       n_rows / sum(n_rows) OVER (PARTITION BY module, format) AS share
FROM (SELECT SURVEY, FolderName, format, module, count(*) AS n_rows,
             count(DISTINCT (HV001, HV002, HVIDX)) AS n_keys, count(DISTINCT source_file) AS n_files
      FROM rm GROUP BY ALL)
