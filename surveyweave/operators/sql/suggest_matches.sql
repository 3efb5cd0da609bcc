-- with: links catalogue citations spans
SELECT * FROM suggestions
