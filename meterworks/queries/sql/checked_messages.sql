-- Every message with the texts and numbers of its fields, and the first check that it fails.
WITH valid AS (
    -- DuckDB also accepts NaN, infinity and trailing commas, which the standard does not.
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
                  regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')
              THEN payload END AS body
    FROM node_messages
), entries AS (
    SELECT message_id, unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS item,
           generate_subscripts(json_keys(body), 1) AS place
    FROM valid WHERE json_type(body) = 'OBJECT'
), fields AS (
    SELECT message_id, name, item ->> '$' AS text,
           CASE WHEN json_type(item) = 'BOOLEAN' THEN (text = 'true')::DOUBLE
                WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(text AS DOUBLE) END AS number
    FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY message_id, name)
), objects AS (
    SELECT message_id, map_from_entries(list((name, text))) AS texts,
           map_from_entries(list((name, number))) AS numbers,
           ['voltage', 'current', 'power_factor', 'frequency'] AS required
    FROM fields GROUP BY message_id
), findings AS (
    SELECT *, list_filter(required, lambda k: NOT map_contains(texts, k))[1] AS absent,
           list_filter(required, lambda k: numbers[k] IS NULL)[1] AS unreadable,
           list_filter(required, lambda k, i:
               numbers[k] NOT BETWEEN [180, 0, 0.3, 47][i] AND [270, 40, 1, 53][i])[1] AS outside,
           list_filter(['active_power', 'energy'],
               lambda k: texts[k] IS NOT NULL AND numbers[k] IS NULL)[1] AS spoiled
    FROM objects
)
SELECT message_id, topic, received_at, payload, texts, numbers,
       CASE WHEN body IS NULL THEN 'invalid_json'
            WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
            WHEN texts IS NULL OR absent IS NOT NULL THEN 'missing_field'
            WHEN unreadable IS NOT NULL THEN 'not_numeric'
            WHEN outside IS NOT NULL THEN 'out_of_range'
            WHEN spoiled IS NOT NULL THEN 'bad_optional' END AS reason,
       CASE WHEN texts IS NULL AND json_type(body) = 'OBJECT' THEN 'voltage'
            ELSE coalesce(absent, unreadable, outside, spoiled) END AS field_name
FROM valid LEFT JOIN findings USING (message_id)
