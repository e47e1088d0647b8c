-- Top 10 books after three products of the fixed profile's weights with the matrix.
WITH entries AS MATERIALIZED (
  SELECT row_number() OVER () AS pos, list_id, user_id, item_id, added_at,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
), matrix AS MATERIALIZED (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(b.pref) AS DECIMAL(38,4)) AS weight
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.pos <> b.pos
  GROUP BY 1, 2
), s0 AS (
  SELECT item_id, CAST(5 AS DECIMAL(24,4)) AS score
  FROM (VALUES ('32042'), ('57'), ('23490'), ('19530'), ('2225')) AS v(item_id)
), s1 AS (
  SELECT m.item_b AS item_id, sum(s.score * CAST(m.weight AS DECIMAL(13,4))) AS score
  FROM s0 s JOIN matrix m ON m.item_a = s.item_id GROUP BY 1
), s2 AS (
  SELECT m.item_b AS item_id, sum(CAST(s.score AS DECIMAL(24,8)) * CAST(m.weight AS DECIMAL(13,4))) AS score
  FROM s1 s JOIN matrix m ON m.item_a = s.item_id GROUP BY 1
), s3 AS (
  SELECT m.item_b AS item_id, sum(CAST(s.score AS DECIMAL(24,12)) * CAST(m.weight AS DECIMAL(13,4))) AS score
  FROM s2 s JOIN matrix m ON m.item_a = s.item_id GROUP BY 1
), rounded AS (
  SELECT item_id, CAST(round(score, 2) AS DECIMAL(38,2)) AS score FROM s3 WHERE score <> 0
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, item_id) AS INTEGER) AS rank, item_id, score
FROM rounded ORDER BY score DESC, item_id LIMIT 10
