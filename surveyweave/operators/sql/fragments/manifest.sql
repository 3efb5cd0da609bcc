ov AS (SELECT DISTINCT ISO AS o_iso, year AS o_year, SurveyYearLabel AS o_label FROM overrides),
cov_lab AS (
  SELECT c.year, c.country, c.ISO, coalesce(o.o_label, c.year) AS lab
  FROM coverage c LEFT JOIN ov o ON c.ISO = o.o_iso AND c.year = o.o_year
),
gaps AS (
  SELECT * FROM rounds r
  WHERE NOT EXISTS (SELECT 1 FROM cov_lab c WHERE c.lab = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode)
),
manifest AS (
  SELECT c.SurveyId, c.FileType, c.SurveyYearLabel, c.ISO3_CountryCode, c.DHS_CountryCode, c.url, c.FileName, c.CountryName,
         c.ISO3_CountryCode || '_' || c.SurveyYearLabel AS FolderName,
         CASE c.FileType WHEN 'Household Member Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_hhm'
                         WHEN 'Individual Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_wo'
                         WHEN 'Men''s Recode' THEN c.ISO3_CountryCode || '_' || c.SurveyYearLabel || '_men' END AS SubFolderName
  FROM catalogue c
  JOIN (SELECT DISTINCT SurveyYearLabel, ISO3_CountryCode FROM gaps WHERE ISO3_CountryCode IS NOT NULL) g
    ON g.SurveyYearLabel = c.SurveyYearLabel AND g.ISO3_CountryCode = c.ISO3_CountryCode
)
