-- population_as_of: rows as computed from the typed tables (typed_tables.sql precedes this text).
, pop_then AS (
  SELECT CAST(trim(id) AS BIGINT) AS id, geslacht_key, CAST(trim(leeftijd_key) AS INTEGER) AS leeftijd_key,
         burgst_key, regio_key, datum_key, CAST(trim(bevolking_1_januari) AS BIGINT) AS bevolking_1_januari,
         CAST(trim(gemiddelde_bevolking) AS DOUBLE) AS gemiddelde_bevolking
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY staged_at DESC, page_file DESC) AS rn
        FROM population_pages WHERE staged_at <= TIMESTAMPTZ '2024-02-01 00:00:00+00')
  WHERE rn = 1 AND regio_key IN (SELECT regio_key FROM regions)
)
SELECT * FROM pop_then
