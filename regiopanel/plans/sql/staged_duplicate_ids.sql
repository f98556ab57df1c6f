-- staged_duplicate_ids: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT id, count(*) AS copies,
  count(DISTINCT (geslacht_key, leeftijd_key, burgst_key, regio_key, datum_key, bevolking_1_januari, gemiddelde_bevolking)) AS versions,
  timezone('UTC', min(staged_at)) AS first_staged_at, timezone('UTC', max(staged_at)) AS last_staged_at,
  count(DISTINCT (geslacht_key, leeftijd_key, burgst_key, regio_key, datum_key, bevolking_1_januari, gemiddelde_bevolking)) > 1 AS changed
FROM population_pages GROUP BY id HAVING count(*) > 1
