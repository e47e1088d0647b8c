-- Books listed at least twice in one list, with exact repeats of whole rows.
WITH rows AS (
  SELECT *, CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
), distinct_rows AS (
  SELECT list_id, item_id, count(*) AS c, sum(pref) AS pref_sum
  FROM rows GROUP BY list_id, user_id, item_id, note, pref_a, pref_b, added_at, source_file
)
SELECT list_id, item_id, sum(c) AS copies, sum(c) - count(*) AS exact_repeats,
       CAST(sum(pref_sum) AS DECIMAL(38,4)) AS pref_sum
FROM distinct_rows GROUP BY list_id, item_id HAVING sum(c) >= 2
