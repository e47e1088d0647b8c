-- One weight per imported cell, the largest.
WITH cells AS (
  SELECT c[1] AS item_a, c[2] AS item_b,
         CASE WHEN len(f) >= 2 AND regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DECIMAL(24,4)) END AS weight,
         len(c) AS nc
  FROM (SELECT f, string_split(f[1], ':') AS c
        FROM (SELECT string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM matrix_lines))
), valid_cells AS (SELECT item_a, item_b, weight FROM cells WHERE nc >= 2 AND weight IS NOT NULL),
imported AS (SELECT item_a, item_b, max(weight) AS weight FROM valid_cells GROUP BY 1, 2)
SELECT item_a, item_b, weight FROM imported
