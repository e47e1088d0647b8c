-- The fixed profile's scores in the stored scores layout.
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
), seeds AS (
  SELECT '0' AS profile_id, item_id, CAST(5 AS DECIMAL(12,4)) AS seed_weight
  FROM (VALUES ('32042'), ('57'), ('23490'), ('19530'), ('2225')) AS v(item_id)
), scores AS (
  SELECT s.profile_id, m.item_b AS item_id,
         CAST(round(sum(CAST(m.weight AS DECIMAL(25,4)) * s.seed_weight), 2) AS DECIMAL(38,2)) AS score
  FROM matrix m JOIN seeds s ON m.item_a = s.item_id GROUP BY 1, 2
)
SELECT item_id, '0' || chr(9) || item_id || chr(9) || CAST(score AS VARCHAR) AS line FROM scores
