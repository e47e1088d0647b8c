-- A profile per user: the distinct books of the user's entries, weight 5.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
)
SELECT DISTINCT CAST(user_id AS VARCHAR) AS profile_id, item_id, CAST(5 AS DECIMAL(12,4)) AS seed_weight
FROM entries WHERE user_id IS NOT NULL
