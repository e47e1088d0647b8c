-- Named top 5 of the fixed profile '0': books 32042, 57, 23490, 19530, 2225 of weight 5.
-- Pairs are formed row by row here, independent of the closed form used on Spark.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, item_id,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL
    AND pref_a IS NOT NULL AND pref_b IS NOT NULL AND isfinite(pref_a) AND isfinite(pref_b)
), seeds AS (
  SELECT '0' AS profile_id, item_id, CAST(5 AS DECIMAL(12,4)) AS seed_weight
  FROM (VALUES ('32042'), ('57'), ('23490'), ('19530'), ('2225')) AS v(item_id)
), matrix AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, sum(b.pref) AS weight
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.pos <> b.pos
  WHERE a.item_id IN (SELECT item_id FROM seeds)
  GROUP BY 1, 2
), scores AS (
  SELECT s.profile_id, m.item_b AS item_id, round(sum(m.weight * s.seed_weight), 2) AS score
  FROM matrix m JOIN seeds s ON m.item_a = s.item_id
  GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, item_id) AS rank
  FROM scores
), names AS (
  SELECT item_id, min(name) AS name FROM books GROUP BY item_id
)
SELECT r.profile_id, CAST(r.rank AS INTEGER) AS rank, r.item_id,
       CAST(r.score AS DECIMAL(38,2)) AS score, n.name
FROM ranked r LEFT JOIN names n ON r.item_id = n.item_id
WHERE r.rank <= 5
