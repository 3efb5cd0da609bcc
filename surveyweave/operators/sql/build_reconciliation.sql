-- with: links catalogue citations
SELECT c.year, c.country, c.ISO, r.SurveyYearLabel, r.DHS_CountryCode, r.CountryName, r.ISO3_CountryCode
FROM coverage c FULL OUTER JOIN rounds r ON c.year = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode
