SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS position, word, count
FROM (
  SELECT word, count(*) AS count FROM (SELECT unnest(string_split(value, ' ')) AS word FROM stream_lines)
  WHERE word <> '' GROUP BY word
)
ORDER BY count DESC, word
LIMIT 20
