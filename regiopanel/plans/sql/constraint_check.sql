-- constraint_check: rows as computed from the typed tables (typed_tables.sql precedes this text).
, t_categorygroup AS (SELECT TRY_CAST(trim(member_key) AS INTEGER) AS catgroup_key, extra AS dimensionkey, title AS catgroup FROM members WHERE dimension = 'CategoryGroups'),
t_geslacht AS (SELECT member_key AS geslacht_key, title AS geslacht FROM members WHERE dimension = 'Geslacht'),
t_burgstaat AS (SELECT member_key AS burgst_key, title AS burgerlijkestaat FROM members WHERE dimension = 'BurgerlijkeStaat'),
t_leeftijd AS (SELECT TRY_CAST(trim(member_key) AS INTEGER) AS leeftijd_key, title AS leeftijd, group_id AS categorygroupid FROM members WHERE dimension = 'Leeftijd'),
t_perioden AS (SELECT member_key AS datum_key, year AS jaar, extra AS status FROM members WHERE dimension = 'Perioden'),
t_regios AS (SELECT member_key AS regio_key, title AS regio FROM members WHERE dimension = 'RegioS'),
t_bevolking AS (SELECT CAST(trim(id) AS BIGINT) AS id, geslacht_key, CAST(trim(leeftijd_key) AS INTEGER) AS leeftijd_key, burgst_key, regio_key, datum_key FROM pop_latest),
t_bodemgebruik AS (SELECT CAST(trim(id) AS BIGINT) AS id, regio_key, datum_key FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page_id DESC, entry_no ASC) AS rn FROM land_stage) WHERE rn = 1)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'categorygroup' AS table_name, 'not_null:catgroup_key' AS rule, count(*) FILTER (WHERE catgroup_key IS NULL) AS violations FROM t_categorygroup
  UNION ALL SELECT 'categorygroup' AS table_name, 'not_null:dimensionkey' AS rule, count(*) FILTER (WHERE dimensionkey IS NULL) AS violations FROM t_categorygroup
  UNION ALL SELECT 'categorygroup' AS table_name, 'not_null:catgroup' AS rule, count(*) FILTER (WHERE catgroup IS NULL) AS violations FROM t_categorygroup
  UNION ALL SELECT 'categorygroup', 'primary_key:catgroup_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_categorygroup WHERE catgroup_key IS NOT NULL GROUP BY catgroup_key HAVING count(*) > 1)
  UNION ALL SELECT 'geslacht' AS table_name, 'not_null:geslacht_key' AS rule, count(*) FILTER (WHERE geslacht_key IS NULL) AS violations FROM t_geslacht
  UNION ALL SELECT 'geslacht' AS table_name, 'not_null:geslacht' AS rule, count(*) FILTER (WHERE geslacht IS NULL) AS violations FROM t_geslacht
  UNION ALL SELECT 'geslacht', 'primary_key:geslacht_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_geslacht WHERE geslacht_key IS NOT NULL GROUP BY geslacht_key HAVING count(*) > 1)
  UNION ALL SELECT 'burgstaat' AS table_name, 'not_null:burgst_key' AS rule, count(*) FILTER (WHERE burgst_key IS NULL) AS violations FROM t_burgstaat
  UNION ALL SELECT 'burgstaat' AS table_name, 'not_null:burgerlijkestaat' AS rule, count(*) FILTER (WHERE burgerlijkestaat IS NULL) AS violations FROM t_burgstaat
  UNION ALL SELECT 'burgstaat', 'primary_key:burgst_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_burgstaat WHERE burgst_key IS NOT NULL GROUP BY burgst_key HAVING count(*) > 1)
  UNION ALL SELECT 'leeftijd' AS table_name, 'not_null:leeftijd_key' AS rule, count(*) FILTER (WHERE leeftijd_key IS NULL) AS violations FROM t_leeftijd
  UNION ALL SELECT 'leeftijd' AS table_name, 'not_null:leeftijd' AS rule, count(*) FILTER (WHERE leeftijd IS NULL) AS violations FROM t_leeftijd
  UNION ALL SELECT 'leeftijd', 'primary_key:leeftijd_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_leeftijd WHERE leeftijd_key IS NOT NULL GROUP BY leeftijd_key HAVING count(*) > 1)
  UNION ALL SELECT 'perioden' AS table_name, 'not_null:datum_key' AS rule, count(*) FILTER (WHERE datum_key IS NULL) AS violations FROM t_perioden
  UNION ALL SELECT 'perioden' AS table_name, 'not_null:jaar' AS rule, count(*) FILTER (WHERE jaar IS NULL) AS violations FROM t_perioden
  UNION ALL SELECT 'perioden' AS table_name, 'not_null:status' AS rule, count(*) FILTER (WHERE status IS NULL) AS violations FROM t_perioden
  UNION ALL SELECT 'perioden', 'primary_key:datum_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_perioden WHERE datum_key IS NOT NULL GROUP BY datum_key HAVING count(*) > 1)
  UNION ALL SELECT 'regios' AS table_name, 'not_null:regio_key' AS rule, count(*) FILTER (WHERE regio_key IS NULL) AS violations FROM t_regios
  UNION ALL SELECT 'regios' AS table_name, 'not_null:regio' AS rule, count(*) FILTER (WHERE regio IS NULL) AS violations FROM t_regios
  UNION ALL SELECT 'regios', 'primary_key:regio_key', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_regios WHERE regio_key IS NOT NULL GROUP BY regio_key HAVING count(*) > 1)
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:geslacht_key' AS rule, count(*) FILTER (WHERE geslacht_key IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:leeftijd_key' AS rule, count(*) FILTER (WHERE leeftijd_key IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:burgst_key' AS rule, count(*) FILTER (WHERE burgst_key IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:regio_key' AS rule, count(*) FILTER (WHERE regio_key IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking' AS table_name, 'not_null:datum_key' AS rule, count(*) FILTER (WHERE datum_key IS NULL) AS violations FROM t_bevolking
  UNION ALL SELECT 'bevolking', 'primary_key:id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_bevolking WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'bodemgebruik' AS table_name, 'not_null:id' AS rule, count(*) FILTER (WHERE id IS NULL) AS violations FROM t_bodemgebruik
  UNION ALL SELECT 'bodemgebruik' AS table_name, 'not_null:regio_key' AS rule, count(*) FILTER (WHERE regio_key IS NULL) AS violations FROM t_bodemgebruik
  UNION ALL SELECT 'bodemgebruik' AS table_name, 'not_null:datum_key' AS rule, count(*) FILTER (WHERE datum_key IS NULL) AS violations FROM t_bodemgebruik
  UNION ALL SELECT 'bodemgebruik', 'primary_key:id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM t_bodemgebruik WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
  UNION ALL SELECT 'bevolking', 'foreign_key:geslacht_key', count(*) FROM t_bevolking WHERE geslacht_key IS NOT NULL AND geslacht_key NOT IN (SELECT geslacht_key FROM t_geslacht WHERE geslacht_key IS NOT NULL)
  UNION ALL SELECT 'bevolking', 'foreign_key:leeftijd_key', count(*) FROM t_bevolking WHERE leeftijd_key IS NOT NULL AND leeftijd_key NOT IN (SELECT leeftijd_key FROM t_leeftijd WHERE leeftijd_key IS NOT NULL)
  UNION ALL SELECT 'bevolking', 'foreign_key:burgst_key', count(*) FROM t_bevolking WHERE burgst_key IS NOT NULL AND burgst_key NOT IN (SELECT burgst_key FROM t_burgstaat WHERE burgst_key IS NOT NULL)
  UNION ALL SELECT 'bevolking', 'foreign_key:regio_key', count(*) FROM t_bevolking WHERE regio_key IS NOT NULL AND regio_key NOT IN (SELECT regio_key FROM t_regios WHERE regio_key IS NOT NULL)
  UNION ALL SELECT 'bevolking', 'foreign_key:datum_key', count(*) FROM t_bevolking WHERE datum_key IS NOT NULL AND datum_key NOT IN (SELECT datum_key FROM t_perioden WHERE datum_key IS NOT NULL)
  UNION ALL SELECT 'bodemgebruik', 'foreign_key:regio_key', count(*) FROM t_bodemgebruik WHERE regio_key IS NOT NULL AND regio_key NOT IN (SELECT regio_key FROM t_regios WHERE regio_key IS NOT NULL)
  UNION ALL SELECT 'bodemgebruik', 'foreign_key:datum_key', count(*) FROM t_bodemgebruik WHERE datum_key IS NOT NULL AND datum_key NOT IN (SELECT datum_key FROM t_perioden WHERE datum_key IS NOT NULL)
  UNION ALL SELECT 'leeftijd', 'foreign_key:categorygroupid', count(*) FROM t_leeftijd WHERE categorygroupid IS NOT NULL AND categorygroupid NOT IN (SELECT catgroup_key FROM t_categorygroup WHERE catgroup_key IS NOT NULL))
