-- Five strongest neighbours of every catalogue book, with both names.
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
), ranked AS (
  SELECT item_a, item_b, weight,
         row_number() OVER (PARTITION BY item_a ORDER BY weight DESC, item_b) AS rank
  FROM matrix WHERE item_a <> item_b
), names AS (SELECT item_id, min(name) AS name FROM books GROUP BY item_id)
SELECT r.item_a, na.name AS name_a, CAST(r.rank AS INTEGER) AS rank, r.item_b, nb.name AS name_b, r.weight
FROM ranked r
LEFT JOIN names na ON na.item_id = r.item_a
LEFT JOIN names nb ON nb.item_id = r.item_b
WHERE r.rank <= 5 AND r.item_a IN (SELECT item_id FROM books)
