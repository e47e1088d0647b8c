-- The matrix of stored vector lines, pairs within one line between different positions.
WITH vsplit AS (
  SELECT row_number() OVER () AS lid, file_name,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM vector_lines
), vparsed AS (
  SELECT lid, file_name,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS list_id,
         list_transform(f[2:], lambda x: {'item_id': split_part(x, ':', 1),
           'pref': CASE WHEN position(':' IN x) > 0 AND regexp_full_match(string_split(x, ':')[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                        THEN TRY_CAST(string_split(x, ':')[2] AS DECIMAL(13,4)) END}) AS es
  FROM vsplit
), vrows AS (
  SELECT lid, file_name, list_id, CAST(i AS INTEGER) AS position, es[i].item_id AS item_id, es[i].pref AS pref
  FROM (SELECT *, unnest(range(1, len(es) + 1)) AS i FROM vparsed
        WHERE list_id IS NOT NULL AND coalesce(list_bool_and(list_transform(es, lambda e: e.pref IS NOT NULL)), true))
)
SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(b.pref) AS DECIMAL(38,4)) AS weight
FROM vrows a JOIN vrows b ON a.lid = b.lid AND a.position <> b.position
GROUP BY 1, 2
