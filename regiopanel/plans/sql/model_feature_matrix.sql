-- model_feature_matrix: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT regio_key, jaar, wegverkeersterrein_growth, woonterrein_growth, bedrijventerrein_growth, begraafplaats_growth, sportterrein_growth, volkstuin_growth, overig_agrarisch_terrein_growth, bevolking_1_januari_growth AS label FROM feature_table
