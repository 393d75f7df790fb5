SELECT src_file, line_no,
  CASE WHEN regexp_matches(split_part(regexp_replace(line, '\r$', ''), chr(9), 1), '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$')
       THEN TRY_CAST(replace(split_part(regexp_replace(line, '\r$', ''), chr(9), 1), 'T', ' ') AS TIMESTAMP) END AS ts,
  CASE WHEN len(string_split(regexp_replace(line, '\r$', ''), chr(9))) >= 2 THEN string_split(regexp_replace(line, '\r$', ''), chr(9))[2] END AS ip,
  CASE WHEN len(string_split(regexp_replace(line, '\r$', ''), chr(9))) >= 3 THEN string_split(regexp_replace(line, '\r$', ''), chr(9))[3] END AS method,
  CASE WHEN len(string_split(regexp_replace(line, '\r$', ''), chr(9))) >= 4 THEN string_split(regexp_replace(line, '\r$', ''), chr(9))[4] END AS path
FROM access_lines WHERE NOT regexp_matches(line, '^\s*$')
