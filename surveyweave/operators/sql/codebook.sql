-- with: links catalogue citations manifest files
SELECT DISTINCT v.var, v.label, d.SurveyId AS survey, d.FileType AS module, d.ISO3_CountryCode AS ISO, d.SurveyYearLabel AS year
FROM variable_labels v JOIN decodable d ON d.name = v.source_file
WHERE upper(v.var) IN ('V155','V156','MV155','MV156','V108','MV108','MCASEID','HHID','CASEID','HV001','HV002','HVIDX','HV005',
                       'MV001','MV002','MV003','MV005','V001','V002','V003','V005')
