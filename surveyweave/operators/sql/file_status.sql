-- with: links catalogue citations manifest files
SELECT * FROM status
