-- Chosen books without any cell, and whether the catalogue holds them.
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
  SELECT profile_id, item_id, max(seed_weight) AS seed_weight FROM (
    SELECT profile_id, f[1] AS item_id, len(f) AS n,
           CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DECIMAL(12,4)) END AS seed_weight
    FROM (SELECT profile_id, string_split(line, ':') AS f FROM profile_lines)
  ) WHERE n >= 2 AND length(item_id) > 0 AND seed_weight IS NOT NULL
  GROUP BY profile_id, item_id
)
SELECT profile_id, item_id, item_id IN (SELECT item_id FROM books) AS in_catalogue
FROM seeds WHERE item_id NOT IN (SELECT item_a FROM matrix)
