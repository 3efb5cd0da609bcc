-- with: links catalogue citations spans
rec AS (
  SELECT c.year, c.country, c.ISO, r.SurveyYearLabel, r.DHS_CountryCode, r.CountryName, r.ISO3_CountryCode
  FROM coverage c FULL OUTER JOIN rounds r ON c.year = r.SurveyYearLabel AND c.ISO IS NOT DISTINCT FROM r.ISO3_CountryCode
)
-- select
SELECT CASE WHEN rec.SurveyYearLabel IS NULL THEN 'cited_only' ELSE 'round_only' END AS side, rec.*,
       CASE WHEN rec.SurveyYearLabel IS NULL THEN (SELECT s.SurveyYearLabel FROM suggestions s WHERE s.ISO = rec.ISO AND s.year = rec.year) END AS suggested,
       CASE WHEN rec.SurveyYearLabel IS NULL THEN (SELECT min(o.SurveyYearLabel) FROM overrides o WHERE o.ISO = rec.ISO AND o.year = rec.year) END AS override
FROM rec WHERE (rec.year IS NULL) <> (rec.SurveyYearLabel IS NULL)
