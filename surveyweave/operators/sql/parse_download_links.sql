-- with: links
SELECT url, SurveyNum, FileName FROM links
