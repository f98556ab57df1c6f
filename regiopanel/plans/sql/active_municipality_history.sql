-- active_municipality_history: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT * FROM municipal_population WHERE regio_key IN (
  SELECT regio_key FROM municipal_population WHERE jaar = (SELECT max(jaar) FROM municipal_population) AND bevolking_1_januari IS NOT NULL)
