-- top_growth_by_year: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT jaar, CAST(rank AS INTEGER) AS rank, regio_key, regio, percentage_growth FROM (
  SELECT *, row_number() OVER (PARTITION BY jaar ORDER BY percentage_growth DESC, regio_key) AS rank
  FROM five_year WHERE percentage_growth IS NOT NULL) WHERE rank <= 5
