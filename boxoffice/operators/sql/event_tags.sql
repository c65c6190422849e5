WITH pieces AS (
  SELECT id AS event_id,
         list_filter(list_transform(string_split(tags, ','),
                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
                     lambda x: x <> '') AS kept
  FROM app_events WHERE tags IS NOT NULL
)
SELECT event_id, CAST(i - 1 AS INTEGER) AS pos, kept[i] AS tag
FROM pieces, generate_series(1, len(kept)) AS g(i)
