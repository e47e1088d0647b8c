-- Named top 5 of every profile against the imported matrix.
WITH cells AS (
  SELECT c[1] AS item_a, c[2] AS item_b,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DECIMAL(24,4)) END AS weight,
         len(c) AS nc
  FROM (SELECT f, string_split(f[1], ':') AS c
        FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM matrix_lines))
), valid_cells AS (SELECT item_a, item_b, weight FROM cells WHERE nc >= 2 AND weight IS NOT NULL),
imported AS (SELECT item_a, item_b, max(weight) AS weight FROM valid_cells GROUP BY 1, 2), seeds AS (
  SELECT profile_id, item_id, max(seed_weight) AS seed_weight FROM (
    SELECT profile_id, f[1] AS item_id, len(f) AS n,
           CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DECIMAL(12,4)) END AS seed_weight
    FROM (SELECT profile_id, string_split(line, ':') AS f FROM profile_lines)
  ) WHERE n >= 2 AND length(item_id) > 0 AND seed_weight IS NOT NULL
  GROUP BY profile_id, item_id
), scores AS (
  SELECT s.profile_id, m.item_b AS item_id,
         CAST(round(sum(CAST(m.weight AS DECIMAL(25,4)) * s.seed_weight), 2) AS DECIMAL(38,2)) AS score
  FROM imported m JOIN seeds s ON m.item_a = s.item_id GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY score DESC, item_id) AS rank FROM scores
), names AS (SELECT item_id, min(name) AS name FROM books GROUP BY item_id)
SELECT r.profile_id, CAST(r.rank AS INTEGER) AS rank, r.item_id, r.score, n.name
FROM ranked r LEFT JOIN names n ON r.item_id = n.item_id WHERE r.rank <= 5
