-- with: links catalogue citations manifest
SELECT c.year, c.country, c.ISO, r.SurveyYearLabel, r.DHS_CountryCode, r.CountryName, r.ISO3_CountryCode
FROM cov_lab c FULL OUTER JOIN rounds r ON c.lab = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode
