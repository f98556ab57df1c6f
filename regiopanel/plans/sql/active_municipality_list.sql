-- active_municipality_list: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, regio, bevolking_1_januari FROM municipal_land_use
WHERE jaar = (SELECT max(jaar) FROM municipal_land_use) AND bevolking_1_januari IS NOT NULL
