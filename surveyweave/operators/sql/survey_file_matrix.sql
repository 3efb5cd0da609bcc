-- with: links catalogue
SELECT SurveyId,
       bool_or(FileType = 'Household Member Recode') AS has_household,
       bool_or(FileType = 'Individual Recode') AS has_women,
       bool_or(FileType = 'Men''s Recode') AS has_men,
       CAST(max(CASE WHEN FileType = 'Household Member Recode' THEN 1 ELSE 0 END)
          + max(CASE WHEN FileType = 'Individual Recode' THEN 1 ELSE 0 END)
          + max(CASE WHEN FileType = 'Men''s Recode' THEN 1 ELSE 0 END) AS INTEGER) AS n_modules,
       count(DISTINCT CASE WHEN FileType NOT IN ('Household Member Recode', 'Individual Recode', 'Men''s Recode') THEN FileName END) AS n_other
FROM catalogue GROUP BY SurveyId
