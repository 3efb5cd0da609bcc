-- with: links catalogue
SELECT * FROM catalogue
