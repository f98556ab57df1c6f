-- cube_total_check: rows as computed from the typed tables (typed_tables.sql precedes this text).
, cube AS (
  SELECT f.*, s.geslacht = 'Totaal mannen en vrouwen' AS sex_total, m.burgerlijkestaat = 'Totaal burgerlijke staat' AS mar_total,
         g.catgroup = 'Totaal' AS age_total,
         a.group_id = (SELECT group_id FROM ages WHERE group_id IS NOT NULL GROUP BY group_id ORDER BY count(*) DESC, group_id LIMIT 1) AS age_detail
  FROM pop_fact f JOIN sexes s USING (geslacht_key) JOIN maritals m USING (burgst_key)
  JOIN ages a USING (leeftijd_key) LEFT JOIN cgroups g ON g.catgroup_key = a.group_id
), n_detail AS (
  SELECT (SELECT count(*) FROM sexes WHERE geslacht <> 'Totaal mannen en vrouwen') AS n_sex,
         (SELECT count(*) FROM maritals WHERE burgerlijkestaat <> 'Totaal burgerlijke staat') AS n_mar,
         (SELECT count(*) FROM ages WHERE group_id = (SELECT group_id FROM ages WHERE group_id IS NOT NULL GROUP BY group_id ORDER BY count(*) DESC, group_id LIMIT 1)) AS n_age
)
SELECT 'sex' AS dimension, t.regio_key, t.datum_key, t.geslacht_key, t.leeftijd_key, t.burgst_key, t.bevolking_1_januari AS total_value,
       CAST(d.s AS BIGINT) AS detail_sum
FROM cube t JOIN (SELECT regio_key, datum_key, leeftijd_key, burgst_key, sum(bevolking_1_januari) AS s, count(bevolking_1_januari) AS n
                  FROM cube WHERE NOT sex_total GROUP BY ALL) d USING (regio_key, datum_key, leeftijd_key, burgst_key)
WHERE t.sex_total AND t.bevolking_1_januari IS NOT NULL AND d.n = (SELECT n_sex FROM n_detail) AND d.s <> t.bevolking_1_januari
UNION ALL
SELECT 'marital', t.regio_key, t.datum_key, t.geslacht_key, t.leeftijd_key, t.burgst_key, t.bevolking_1_januari, CAST(d.s AS BIGINT)
FROM cube t JOIN (SELECT regio_key, datum_key, geslacht_key, leeftijd_key, sum(bevolking_1_januari) AS s, count(bevolking_1_januari) AS n
                  FROM cube WHERE NOT mar_total GROUP BY ALL) d USING (regio_key, datum_key, geslacht_key, leeftijd_key)
WHERE t.mar_total AND t.bevolking_1_januari IS NOT NULL AND d.n = (SELECT n_mar FROM n_detail) AND d.s <> t.bevolking_1_januari
UNION ALL
SELECT 'age', t.regio_key, t.datum_key, t.geslacht_key, t.leeftijd_key, t.burgst_key, t.bevolking_1_januari, CAST(d.s AS BIGINT)
FROM cube t JOIN (SELECT regio_key, datum_key, geslacht_key, burgst_key, sum(bevolking_1_januari) AS s, count(bevolking_1_januari) AS n
                  FROM cube WHERE age_detail GROUP BY ALL) d USING (regio_key, datum_key, geslacht_key, burgst_key)
WHERE t.age_total AND t.bevolking_1_januari IS NOT NULL AND d.n = (SELECT n_age FROM n_detail) AND d.s <> t.bevolking_1_januari
