-- The co-occurrence matrix of all entries, pairs formed row by row.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
), matrix AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(b.pref) AS DECIMAL(38,4)) AS weight,
         count(*) AS pairs
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.pos <> b.pos
  GROUP BY 1, 2
)
SELECT item_a, item_b, weight FROM matrix
