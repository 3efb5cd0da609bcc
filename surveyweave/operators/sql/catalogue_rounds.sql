-- with: links catalogue
SELECT * FROM rounds
