-- with: links
SELECT url, CASE WHEN SurveyNum IS NULL THEN 'no_survey_number' ELSE 'no_file_name' END AS reason
FROM links_all WHERE SurveyNum IS NULL OR FileName IS NULL
