-- Per source file: rows, repeated rows, lists, rows failing the entry rule, time range.
SELECT source_file, count(*) AS rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM list_entries d WHERE d.source_file = s.source_file)) AS repeated_rows,
       count(DISTINCT list_id) AS lists,
       count(*) FILTER (WHERE NOT (list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL
                               AND pref_b IS NOT NULL AND isfinite(pref_a) AND isfinite(pref_b))) AS bad_rows,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM list_entries s GROUP BY source_file
