-- feed_scan: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT page_id, CAST(entry_no AS INTEGER) AS entry_no, nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Key(?:\s[^>]*[^/])?>([^<]*)</d:Key>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Key", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Title(?:\s[^>]*[^/])?>([^<]*)</d:Title>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Title",
  nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:Description(?:\s[^>]*[^/])?>([^<]*)</d:Description>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "Description", nullif(replace(replace(replace(replace(replace(replace(regexp_extract(props, '<d:CategoryGroupID(?:\s[^>]*[^/])?>([^<]*)</d:CategoryGroupID>', 1), '&#xD;', chr(13)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&'), '') AS "CategoryGroupID"
FROM entry_props WHERE entity = 'RegioS'
