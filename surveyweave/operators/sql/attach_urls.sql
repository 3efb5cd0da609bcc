-- with: links catalogue
SELECT SurveyNum, FileName, SurveyId, FileType, SurveyYearLabel, DHS_CountryCode, CountryName, url FROM attached
