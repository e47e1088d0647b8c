-- One weight per profile and chosen book, the largest.
WITH seeds AS (
  SELECT profile_id, item_id, max(seed_weight) AS seed_weight FROM (
    SELECT profile_id, f[1] AS item_id, len(f) AS n,
           CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[2] AS DECIMAL(12,4)) END AS seed_weight
    FROM (SELECT profile_id, string_split(line, ':') AS f FROM profile_lines)
  ) WHERE n >= 2 AND length(item_id) > 0 AND seed_weight IS NOT NULL
  GROUP BY profile_id, item_id
)
SELECT profile_id, item_id, seed_weight FROM seeds
