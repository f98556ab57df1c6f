-- dimension_refresh: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT dimension, member_key, title, description, group_id, extra, year FROM members
