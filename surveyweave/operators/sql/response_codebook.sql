-- with: links catalogue citations manifest files
SELECT d.SurveyId AS survey, d.FileType AS module, d.ISO3_CountryCode AS ISO, d.SurveyYearLabel AS year, v.source_file, v.var, v.code, v.label
FROM value_labels v JOIN decodable d ON d.name = v.source_file AND d.format = 'stata'
WHERE upper(v.var) IN ('V155','V156','MV155','MV156','V108','MV108','MCASEID','HHID','CASEID','HV001','HV002','HVIDX','HV005',
                       'MV001','MV002','MV003','MV005','V001','V002','V003','V005')
