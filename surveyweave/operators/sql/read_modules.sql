-- with: links catalogue citations manifest files modules
SELECT SURVEY, FolderName, format, module, source_file, HV001, HV002, HVIDX, HHID, CASEID, MCASEID, HV005, V005, MV005,
       V108, V155, V156, MV108, MV155, MV156 FROM rm
