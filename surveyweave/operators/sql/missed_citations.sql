-- with: links catalogue citations manifest
names AS (
  SELECT COUNTRY_ID AS iso, COUNTRY_NAME_EN AS name FROM country_codes
  UNION ALL SELECT COUNTRY_ID, 'Morvania' FROM country_codes WHERE COUNTRY_NAME_EN = 'Morvania (Federal Republic of)'
  UNION ALL SELECT COUNTRY_ID, 'Kestovia' FROM country_codes WHERE COUNTRY_NAME_EN = 'Ellandra'
),
heads AS (SELECT iso, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) || ' dhs ' AS head FROM names),
notes AS (SELECT submission_id, trim(regexp_replace(lower(NOTE), '\s+', ' ', 'g')) AS note FROM submissions WHERE NOTE IS NOT NULL),
named AS (
  SELECT iso, submission_id, rtrim(regexp_extract(substr(note, length(head) + 1), '^[0-9-]+'), '-') AS label
  FROM notes JOIN heads ON starts_with(note, head)
)
-- select
SELECT g.SurveyYearLabel, g.DHS_CountryCode, g.CountryName, g.ISO3_CountryCode, count(DISTINCT n.submission_id) AS n_submissions,
       (SELECT count(*) FROM manifest m WHERE m.SurveyYearLabel = g.SurveyYearLabel AND m.ISO3_CountryCode = g.ISO3_CountryCode) AS n_files
FROM gaps g JOIN named n ON n.iso = g.ISO3_CountryCode AND n.label = g.SurveyYearLabel
GROUP BY g.SurveyYearLabel, g.DHS_CountryCode, g.CountryName, g.ISO3_CountryCode
