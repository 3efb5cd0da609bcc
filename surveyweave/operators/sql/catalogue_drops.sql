-- with: links catalogue
SELECT d.SurveyNum, d.FileName, d.SurveyId, d.FileType, d.SurveyYearLabel, d.DHS_CountryCode, d.CountryName,
       CASE WHEN NOT EXISTS (SELECT 1 FROM links l WHERE l.SurveyNum = d.SurveyNum AND l.FileName = upper(d.FileName))
            THEN 'no_link' ELSE 'country_mismatch' END AS reason
FROM datasets d
WHERE NOT EXISTS (SELECT 1 FROM catalogue c JOIN ds x ON x.SurveyId = c.SurveyId AND x.FileName = c.FileName
                  WHERE x.SurveyNum = d.SurveyNum AND x.FileName = upper(d.FileName)
                    AND x.DHS_CountryCode = d.DHS_CountryCode AND x.CountryName = d.CountryName)
