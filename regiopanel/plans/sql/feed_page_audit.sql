-- feed_page_audit: rows as computed from the typed tables (typed_tables.sql precedes this text).
, audit_chosen AS (
  SELECT dataset, entity, skip, page_id, body FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, entity, skip ORDER BY fetched_at DESC, page_id ASC) AS rn
    FROM feed_pages WHERE http_status = 200) WHERE rn = 1
)
SELECT a.dataset, a.entity, a.skip, a.attempts, a.failures, a.successes,
       CAST(CASE WHEN c.page_id IS NULL THEN NULL WHEN c.body IS NULL THEN NULL
            ELSE len(regexp_extract_all(c.body, '<entry>')) END AS INTEGER) AS entries,
       CASE WHEN a.successes > 0 THEN 'ok' ELSE 'failed' END AS status, timezone('UTC', a.last_fetched_at) AS last_fetched_at
FROM (SELECT dataset, entity, skip, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failures,
             count(*) FILTER (WHERE http_status = 200) AS successes, max(fetched_at) AS last_fetched_at
      FROM feed_pages GROUP BY dataset, entity, skip) a
LEFT JOIN audit_chosen c USING (dataset, entity, skip)
