-- with: links catalogue citations manifest files modules runs finals
asked AS (
  SELECT c.SurveyId, c.ISO3_CountryCode, c.SurveyYearLabel, 'F' AS sex, w.v012 AS age, w.v005 / 1000000.0 AS wt, coalesce(w.v155, w.v108) AS answer
  FROM (SELECT DISTINCT * FROM women_records) w JOIN chosen c ON c.name = w.source_file
  UNION ALL
  SELECT c.SurveyId, c.ISO3_CountryCode, c.SurveyYearLabel, 'M', m.mv012, m.mv005 / 1000000.0, coalesce(m.mv155, m.mv108)
  FROM (SELECT DISTINCT * FROM men_records) m JOIN chosen c ON c.name = m.source_file
),
wanted AS (
  SELECT DISTINCT indicator, CAST(regexp_extract(indicator, '[0-9]+') AS INT) AS lo,
         CAST(regexp_extract(indicator, 'T([0-9]+)', 1) AS INT) AS hi, regexp_extract(indicator, '[.]([FM])$', 1) AS only_sex
  FROM submissions WHERE regexp_full_match(indicator, 'LR[.]AG[0-9]+T[0-9]+([.][FM])?')
)
-- select
SELECT SurveyId AS SURVEY, ISO3_CountryCode AS ISO, SurveyYearLabel AS year, indicator, count(*) AS n_eligible,
       CASE WHEN sum(wt) <> 0 THEN 100 * sum(CASE WHEN answer IN (1, 2) THEN wt ELSE 0 END) / sum(wt) END AS obs_value,
       min(age) AS youngest, max(age) AS oldest
FROM asked JOIN wanted ON age BETWEEN lo AND hi AND only_sex IN ('', sex)
WHERE answer BETWEEN 0 AND 4 GROUP BY ALL
