-- with: links catalogue citations manifest
SELECT * FROM manifest
