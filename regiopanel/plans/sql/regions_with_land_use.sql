-- regions_with_land_use: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, regio, count(*) AS n_years FROM municipal_land_use GROUP BY regio_key, regio
