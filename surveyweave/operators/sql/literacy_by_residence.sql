-- with: links catalogue citations manifest files modules runs
sas_folders AS (
  SELECT DISTINCT FolderName FROM rm WHERE format = 'sas' AND FolderName IN (SELECT FolderName FROM retry_folders)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'sas')
),
stata_folders AS (
  SELECT DISTINCT FolderName FROM rm WHERE format = 'stata' AND FolderName IN (SELECT FolderName FROM pend)
    AND FolderName IN (SELECT FolderName FROM linkable WHERE format = 'stata')
    AND FolderName NOT IN (SELECT FolderName FROM sas_folders)
),
chosen AS (
  SELECT d.name, d.SurveyId FROM decodable d
  WHERE (d.format = 'sas' AND d.FolderName IN (SELECT FolderName FROM sas_folders))
     OR (d.format = 'stata' AND d.FolderName IN (SELECT FolderName FROM stata_folders))
),
resp AS (
  SELECT c.SurveyId AS SURVEY, 'female' AS sex, coalesce(w.v155, w.v108) AS answer, w.v005 / 1000000.0 AS wt,
         CASE w.v025 WHEN 1 THEN 'urban' WHEN 2 THEN 'rural' END AS residence
  FROM (SELECT DISTINCT * FROM women_records) w JOIN chosen c ON c.name = w.source_file
  UNION ALL
  SELECT c.SurveyId, 'male', coalesce(m.mv155, m.mv108), m.mv005 / 1000000.0,
         CASE m.mv025 WHEN 1 THEN 'urban' WHEN 2 THEN 'rural' END
  FROM (SELECT DISTINCT * FROM men_records) m JOIN chosen c ON c.name = m.source_file
)
-- select
SELECT SURVEY, sex, residence, count(*) AS n_eligible,
       CASE WHEN sum(wt) <> 0 THEN sum(CASE WHEN answer IN (1, 2) THEN wt ELSE 0 END) / sum(wt) END AS literate_share
FROM resp WHERE answer BETWEEN 0 AND 4 GROUP BY SURVEY, sex, residence
