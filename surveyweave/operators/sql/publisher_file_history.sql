-- with: history
SELECT * FROM history
