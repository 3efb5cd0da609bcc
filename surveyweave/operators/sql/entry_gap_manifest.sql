-- with: links catalogue citations
gaps0 AS (
  SELECT * FROM rounds r
  WHERE NOT EXISTS (SELECT 1 FROM coverage c WHERE c.year = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode)
)
-- select
SELECT c.SurveyId, c.FileType, c.SurveyYearLabel, c.ISO3_CountryCode, c.DHS_CountryCode, c.url, c.FileName, c.CountryName,
       c.ISO3_CountryCode || '_' || c.SurveyYearLabel AS FolderName,
       CASE c.FileType WHEN 'Household Member Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_hhm'
                       WHEN 'Individual Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_wo'
                       WHEN 'Men''s Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_men' END AS SubFolderName
FROM catalogue c
JOIN (SELECT DISTINCT SurveyYearLabel, ISO3_CountryCode FROM gaps0 WHERE ISO3_CountryCode IS NOT NULL) g
  ON g.SurveyYearLabel = c.SurveyYearLabel AND g.ISO3_CountryCode = c.ISO3_CountryCode
