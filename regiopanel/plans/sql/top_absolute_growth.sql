-- top_absolute_growth: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT CAST(row_number() OVER (ORDER BY absolute_growth DESC NULLS LAST, regio_key) AS INTEGER) AS rank, *
FROM five_year WHERE jaar = (SELECT max(jaar) FROM municipal_population) AND bevolking_1_januari IS NOT NULL
ORDER BY absolute_growth DESC NULLS LAST, regio_key LIMIT 5
