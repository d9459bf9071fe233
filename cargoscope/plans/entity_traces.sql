-- Per audited entity: row count, newest 200 row ids, their distinct non-empty trace ids, latest time.
WITH e AS (
  SELECT a.id, a.created_at, a.trace_id, u.entity_id
  FROM action_log a, unnest(list_distinct(a.entity_ids)) AS u(entity_id)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY created_at DESC, id) AS rn FROM e
)
SELECT entity_id, count(*)::BIGINT AS event_count,
       list(id ORDER BY rn) FILTER (WHERE rn <= 200) AS recent_ids,
       coalesce(list_sort(list_distinct(list(trace_id) FILTER (WHERE rn <= 200 AND trace_id <> ''))), []) AS trace_ids,
       max(created_at) AS last_at
FROM r GROUP BY entity_id
