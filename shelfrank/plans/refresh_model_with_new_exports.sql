-- The matrix of the store's entries and the current exports' entries as one bag.
WITH latest AS (
  SELECT * FROM export_lines e
  WHERE uploaded_at = (SELECT max(uploaded_at) FROM export_lines x WHERE x.file_name = e.file_name)
), typed AS (
  SELECT file_name, line_no, line, uploaded_at, starts_with(line, 'u') AS skipped, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS user_id,
         f[2] AS item_id, f[3] AS note,
         CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[4] AS DECIMAL(12,4)) END AS pref_a,
         CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(f[5] AS DECIMAL(12,4)) END AS pref_b,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS list_id
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM latest)
), classified AS (
  SELECT *, CASE WHEN skipped THEN NULL
                 WHEN n < 6 THEN 'fewer than 6 fields'
                 WHEN user_id IS NULL THEN 'bad user id'
                 WHEN list_id IS NULL THEN 'bad list id'
                 WHEN pref_a IS NULL THEN 'bad rating'
                 WHEN pref_b IS NULL THEN 'bad bonus' END AS reason
  FROM typed
), parsed AS (SELECT * FROM classified WHERE NOT skipped AND reason IS NULL), both_sources AS (
  SELECT list_id, item_id,
         CAST(CAST(pref_a AS VARCHAR) AS DECIMAL(12,4)) + CAST(CAST(pref_b AS VARCHAR) AS DECIMAL(12,4)) AS pref
  FROM list_entries
  WHERE list_id IS NOT NULL AND item_id IS NOT NULL AND pref_a IS NOT NULL AND pref_b IS NOT NULL
    AND isfinite(pref_a) AND isfinite(pref_b)
  UNION ALL
  SELECT list_id, item_id, pref_a + pref_b FROM parsed
), entries AS MATERIALIZED (SELECT row_number() OVER () AS pos, * FROM both_sources), matrix AS MATERIALIZED (
  SELECT a.item_id AS item_a, b.item_id AS item_b, CAST(sum(b.pref) AS DECIMAL(38,4)) AS weight
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.pos <> b.pos
  GROUP BY 1, 2
)
SELECT item_a, item_b, weight FROM matrix
