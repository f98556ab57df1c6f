-- holdout_split: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, jaar, wegverkeersterrein_growth, woonterrein_growth, bedrijventerrein_growth, begraafplaats_growth, sportterrein_growth, volkstuin_growth, overig_agrarisch_terrein_growth, bevolking_1_januari_growth AS label,
  CAST(('0x' || substr(md5('42:' || regio_key || ':' || CAST(jaar AS VARCHAR)), 1, 8)) AS UBIGINT) < 858993459.2 AS is_test FROM feature_table
