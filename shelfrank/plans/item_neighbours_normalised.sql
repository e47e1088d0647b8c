-- For every book, the ten others with the greatest cell in proportion to their own row; quotients are compared to 24 places.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
), matrix AS MATERIALIZED (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(b.pref) AS DECIMAL(38,4)) AS weight,
         count(*) AS pairs
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.pos <> b.pos
  GROUP BY 1, 2
), row_weights AS (
  SELECT item_a AS item_b, sum(weight) AS row_weight FROM matrix GROUP BY 1 HAVING sum(weight) > 0
), ranked AS (
  SELECT item_a, item_b, CAST(weight AS DOUBLE) / CAST(row_weight AS DOUBLE) AS similarity,
         row_number() OVER (PARTITION BY item_a ORDER BY
           CAST(weight * 10000 AS HUGEINT) * 1000000000000000000000000 // CAST(row_weight * 10000 AS HUGEINT) DESC, item_b) AS rank
  FROM matrix JOIN row_weights USING (item_b) WHERE item_a <> item_b
)
SELECT item_a, CAST(rank AS INTEGER) AS rank, item_b, similarity FROM ranked WHERE rank <= 10
