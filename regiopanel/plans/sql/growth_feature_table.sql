-- growth_feature_table: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT * FROM feature_table
