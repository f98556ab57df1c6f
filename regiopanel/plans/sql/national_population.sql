-- national_population: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, jaar, geslacht, bevolking_1_januari FROM national_population
