-- with: citations
SELECT label,
  CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN CAST(label AS INTEGER)
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN CAST(substr(label, 1, 4) AS INTEGER)
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{4}') AND CAST(substr(label, 6, 4) AS INTEGER) >= CAST(substr(label, 1, 4) AS INTEGER)
         THEN CAST(substr(label, 1, 4) AS INTEGER) END AS start_year,
  CASE WHEN regexp_full_match(label, '[0-9]{4}') THEN CAST(label AS INTEGER)
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{2}') THEN
         CAST(substr(label, 1, 4) AS INTEGER) - CAST(substr(label, 1, 4) AS INTEGER) % 100 + CAST(substr(label, 6, 2) AS INTEGER)
         + CASE WHEN CAST(substr(label, 6, 2) AS INTEGER) < CAST(substr(label, 1, 4) AS INTEGER) % 100 THEN 100 ELSE 0 END
       WHEN regexp_full_match(label, '[0-9]{4}-[0-9]{4}') AND CAST(substr(label, 6, 4) AS INTEGER) >= CAST(substr(label, 1, 4) AS INTEGER)
         THEN CAST(substr(label, 6, 4) AS INTEGER) END AS end_year
FROM (SELECT SurveyYearLabel AS label FROM datasets UNION SELECT year FROM classified WHERE status = 'cited')
