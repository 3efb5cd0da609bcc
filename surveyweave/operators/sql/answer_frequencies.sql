-- with: links catalogue citations manifest files modules
SELECT SURVEY, format, module, variable, value, count(*) AS n_rows FROM (
  SELECT SURVEY, format, module, 'V108' AS variable, V108 AS value FROM rm WHERE module = 'Individual Recode'
  UNION ALL SELECT SURVEY, format, module, 'V155', V155 FROM rm WHERE module = 'Individual Recode'
  UNION ALL SELECT SURVEY, format, module, 'V156', V156 FROM rm WHERE module = 'Individual Recode'
  UNION ALL SELECT SURVEY, format, module, 'MV108', MV108 FROM rm WHERE module = 'Men''s Recode'
  UNION ALL SELECT SURVEY, format, module, 'MV155', MV155 FROM rm WHERE module = 'Men''s Recode'
  UNION ALL SELECT SURVEY, format, module, 'MV156', MV156 FROM rm WHERE module = 'Men''s Recode'
) GROUP BY ALL
