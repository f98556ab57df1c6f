-- inactive_municipalities: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, max(regio) AS regio,
  min(jaar) FILTER (WHERE bevolking_1_januari IS NOT NULL) AS first_active_year,
  max(jaar) FILTER (WHERE bevolking_1_januari IS NOT NULL) AS last_active_year
FROM municipal_population WHERE regio_key NOT IN (
  SELECT regio_key FROM municipal_population WHERE jaar = (SELECT max(jaar) FROM municipal_population) AND bevolking_1_januari IS NOT NULL)
GROUP BY regio_key
