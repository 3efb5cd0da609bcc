ds AS (
  SELECT SurveyNum, upper(FileName) AS FileName, SurveyId, FileType, SurveyYearLabel, DHS_CountryCode, CountryName
  FROM datasets
),
attached AS (
  SELECT d.SurveyNum, d.FileName, d.SurveyId, d.FileType, d.SurveyYearLabel, d.DHS_CountryCode, d.CountryName, l.url
  FROM ds d JOIN links l ON l.SurveyNum = d.SurveyNum AND l.FileName = d.FileName
),
catalogue AS (
  SELECT a.SurveyId, a.FileType, a.SurveyYearLabel, p.ISO3_CountryCode, a.DHS_CountryCode, a.url, a.FileName, a.CountryName
  FROM attached a JOIN publisher_countries p ON p.DHS_CountryCode = a.DHS_CountryCode AND p.CountryName = a.CountryName
),
rounds AS (
  SELECT DISTINCT SurveyYearLabel, DHS_CountryCode, CountryName, ISO3_CountryCode FROM catalogue
)
