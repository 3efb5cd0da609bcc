split_paths AS (
  SELECT path, length, head,
         CASE WHEN starts_with(path, '/data/stata_files/') THEN 'stata'
              WHEN starts_with(path, '/data/sas_files/') THEN 'sas' END AS root,
         string_split(CASE WHEN starts_with(path, '/data/stata_files/') THEN substr(path, 19)
                           WHEN starts_with(path, '/data/sas_files/') THEN substr(path, 17) END, '/') AS segs
  FROM file_listing
),
lsf AS (
  SELECT path, root, segs[1] AS FolderName,
         CASE WHEN segs[2] = 'original_downloaded_zipfiles' THEN 'archive'
              WHEN len(segs) = 4 AND segs[3] IN ('microdata', 'documentation') THEN segs[3] ELSE 'other' END AS area,
         segs[2] AS seg2, segs[len(segs)] AS name, length, head
  FROM split_paths WHERE root IS NOT NULL AND len(segs) >= 2
),
counts AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT source_file FROM household_members UNION ALL SELECT source_file FROM women_records
    UNION ALL SELECT source_file FROM men_records) GROUP BY source_file
),
status AS (
  SELECT path, root, FolderName, seg2 AS SubFolderName, name, fmt AS format, ok,
         CASE WHEN ok THEN coalesce(n, 0) END AS n_rows, CASE WHEN NOT ok THEN 'bad_signature' END AS error
  FROM (
    SELECT l.*, f.fmt,
           CASE WHEN f.fmt = 'stata' THEN coalesce(starts_with(hex(l.head), '3C73746174615F6474613E'), false)
                ELSE coalesce(starts_with(hex(l.head), '000000000000000000000000C2EA8160'), false) END AS ok
    FROM lsf l, LATERAL (SELECT CASE WHEN lower(l.name) LIKE '%.dta' THEN 'stata'
                                     WHEN lower(l.name) LIKE '%.sas7bdat' THEN 'sas' END AS fmt) f
    WHERE l.area = 'microdata' AND f.fmt IS NOT NULL
  ) x LEFT JOIN counts c ON c.source_file = x.name
),
cand AS (
  SELECT 'stata' AS fmt, replace(FileName, 'DT.ZIP', 'FL.DTA') AS dn, SurveyId, FolderName, FileType, SurveyYearLabel, ISO3_CountryCode FROM manifest
  UNION ALL
  SELECT 'sas', replace(replace(FileName, 'DT.ZIP', 'FL.DTA'), 'FL.DTA', 'FL.SAS7BDAT'), SurveyId, FolderName, FileType, SurveyYearLabel, ISO3_CountryCode FROM manifest
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fmt, dn ORDER BY SurveyId, FolderName, FileType) AS rn FROM cand) WHERE rn = 1
),
resolved_files AS (
  SELECT s.path, s.name, s.format, s.ok, b.dn IS NOT NULL AS matched, b.SurveyId, b.FileType, b.SurveyYearLabel,
         b.ISO3_CountryCode, b.FolderName
  FROM status s LEFT JOIN best b ON b.fmt = s.format AND b.dn = upper(s.name)
),
decodable AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY path) AS rn FROM resolved_files WHERE matched AND ok) WHERE rn = 1
)
