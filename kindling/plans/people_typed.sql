WITH stripped AS (
  SELECT source_file, line_no, name,
         regexp_replace(age, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS age,
         regexp_replace(height, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS height
  FROM people
)
SELECT source_file, line_no, name,
       TRY_CAST(CASE WHEN regexp_full_match(age, '-?[0-9]+') THEN age END AS BIGINT) AS age,
       TRY_CAST(CASE WHEN regexp_full_match(height, '-?[0-9]+') THEN height END AS BIGINT) AS height
FROM stripped
