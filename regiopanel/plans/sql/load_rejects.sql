-- load_rejects: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT id, regio_key, datum_key, reason, page_file FROM (
  SELECT p.*, CASE
    WHEN p.regio_key NOT IN (SELECT member_key FROM members WHERE dimension = 'RegioS') THEN 'unknown_region'
    WHEN p.datum_key NOT IN (SELECT member_key FROM members WHERE dimension = 'Perioden') THEN 'unknown_period'
    WHEN p.geslacht_key NOT IN (SELECT member_key FROM members WHERE dimension = 'Geslacht') THEN 'unknown_sex'
    WHEN p.burgst_key NOT IN (SELECT member_key FROM members WHERE dimension = 'BurgerlijkeStaat') THEN 'unknown_marital_status'
    WHEN p.leeftijd_key NOT IN (SELECT member_key FROM members WHERE dimension = 'Leeftijd') THEN 'unknown_age'
    WHEN (p.id IS NOT NULL AND try_cast(trim(p.id) AS BIGINT) IS NULL)
      OR (p.leeftijd_key IS NOT NULL AND try_cast(trim(p.leeftijd_key) AS INTEGER) IS NULL)
      OR (p.bevolking_1_januari IS NOT NULL AND try_cast(trim(p.bevolking_1_januari) AS BIGINT) IS NULL)
      OR (p.gemiddelde_bevolking IS NOT NULL AND try_cast(trim(p.gemiddelde_bevolking) AS DOUBLE) IS NULL) THEN 'bad_number'
  END AS reason FROM pop_latest p) WHERE reason IS NOT NULL
