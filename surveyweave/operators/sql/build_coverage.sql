-- with: citations
SELECT * FROM coverage
