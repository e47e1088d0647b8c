-- One sorted vector of (item_id, pref) per list, repeats included.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
)
SELECT list_id, CAST(count(*) AS INTEGER) AS n_entries,
       list(struct_pack(item_id := item_id, pref := pref) ORDER BY item_id, pref) AS entries
FROM entries GROUP BY list_id
