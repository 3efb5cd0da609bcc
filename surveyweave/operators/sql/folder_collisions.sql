-- with: links catalogue citations manifest
SELECT FolderName, count(DISTINCT SurveyId) AS n_surveys, list_sort(list(DISTINCT SurveyId)) AS survey_ids, count(*) AS n_files
FROM manifest GROUP BY FolderName HAVING count(DISTINCT SurveyId) > 1
