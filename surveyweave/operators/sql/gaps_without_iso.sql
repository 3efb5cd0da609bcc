-- with: links catalogue citations manifest
SELECT g.SurveyYearLabel, g.DHS_CountryCode, g.CountryName, count(c.SurveyId) AS n_files, count(DISTINCT c.SurveyId) AS n_surveys
FROM gaps g LEFT JOIN catalogue c ON c.SurveyYearLabel = g.SurveyYearLabel AND c.DHS_CountryCode = g.DHS_CountryCode
     AND c.CountryName = g.CountryName AND c.ISO3_CountryCode IS NULL
WHERE g.ISO3_CountryCode IS NULL GROUP BY ALL
