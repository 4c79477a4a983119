SELECT line_id, CAST(pos - 1 AS INTEGER) AS pos, word
FROM (
  SELECT line_id, unnest(string_split(value, ' ')) AS word, unnest(generate_series(1, len(string_split(value, ' ')))) AS pos
  FROM stream_lines
)
