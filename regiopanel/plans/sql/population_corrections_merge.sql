-- population_corrections_merge: rows as computed from the typed tables (typed_tables.sql precedes this text).
, pop_then AS (
  SELECT CAST(trim(id) AS BIGINT) AS id, geslacht_key, CAST(trim(leeftijd_key) AS INTEGER) AS leeftijd_key,
         burgst_key, regio_key, datum_key, CAST(trim(bevolking_1_januari) AS BIGINT) AS bevolking_1_januari,
         CAST(trim(gemiddelde_bevolking) AS DOUBLE) AS gemiddelde_bevolking
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY staged_at DESC, page_file DESC) AS rn
        FROM population_pages WHERE staged_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00')
  WHERE rn = 1 AND regio_key IN (SELECT regio_key FROM regions)
)
SELECT n.id, CASE WHEN o.id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.bevolking_1_januari AS old_bevolking_1_januari, n.bevolking_1_januari AS new_bevolking_1_januari,
       o.gemiddelde_bevolking AS old_gemiddelde_bevolking, n.gemiddelde_bevolking AS new_gemiddelde_bevolking
FROM pop_fact n LEFT JOIN pop_then o ON o.id = n.id
WHERE o.id IS NULL OR n.geslacht_key IS DISTINCT FROM o.geslacht_key OR n.leeftijd_key IS DISTINCT FROM o.leeftijd_key
   OR n.burgst_key IS DISTINCT FROM o.burgst_key OR n.regio_key IS DISTINCT FROM o.regio_key
   OR n.datum_key IS DISTINCT FROM o.datum_key OR n.bevolking_1_januari IS DISTINCT FROM o.bevolking_1_januari
   OR n.gemiddelde_bevolking IS DISTINCT FROM o.gemiddelde_bevolking
