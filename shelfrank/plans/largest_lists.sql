-- The ten lists with the most ordered entry pairs.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
), per_list AS (
  SELECT list_id, count(*) AS entries, count(*) * (count(*) - 1) AS pairs,
         count(DISTINCT item_id) AS distinct_items
  FROM entries GROUP BY list_id
)
SELECT CAST(row_number() OVER (ORDER BY pairs DESC, list_id) AS INTEGER) AS rank,
       list_id, entries, pairs, distinct_items
FROM per_list ORDER BY pairs DESC, list_id LIMIT 10
