-- with: links catalogue
SELECT a.*, p.ISO3_CountryCode FROM attached a
JOIN publisher_countries p ON p.DHS_CountryCode = a.DHS_CountryCode AND p.CountryName = a.CountryName
