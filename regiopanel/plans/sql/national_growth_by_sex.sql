-- national_growth_by_sex: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, geslacht, jaar, bevolking_1_januari, previous_year, bevolking_1_januari - previous_year AS absolute_growth,
  CASE WHEN previous_year <> 0 THEN (bevolking_1_januari - previous_year) / CAST(previous_year AS DOUBLE) * 100 END AS relative_growth
FROM (SELECT *, lag(bevolking_1_januari) OVER (PARTITION BY regio_key, geslacht ORDER BY jaar) AS previous_year
      FROM national_population WHERE geslacht <> 'Totaal mannen en vrouwen')
