-- Books used in entries that the catalogue lacks.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
)
SELECT item_id, count(*) AS entries, count(DISTINCT list_id) AS lists
FROM entries WHERE item_id NOT IN (SELECT item_id FROM books)
GROUP BY item_id
