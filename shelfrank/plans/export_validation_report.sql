-- Per export file: latest upload, uploads, lines, skipped, malformed, accepted.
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
), parsed AS (SELECT * FROM classified WHERE NOT skipped AND reason IS NULL), uploads AS (
  SELECT file_name, max(uploaded_at) AS uploaded_at, count(DISTINCT uploaded_at) AS uploads
  FROM export_lines GROUP BY file_name
)
SELECT u.file_name, u.uploaded_at, u.uploads, count(*) AS lines,
       count(*) FILTER (WHERE skipped) AS skipped,
       count(*) FILTER (WHERE NOT skipped AND reason IS NOT NULL) AS malformed,
       count(*) FILTER (WHERE NOT skipped AND reason IS NULL) AS accepted
FROM uploads u JOIN classified c ON c.file_name = u.file_name
GROUP BY u.file_name, u.uploaded_at, u.uploads
