-- uses: checked_messages
SELECT topic, count(*) - count(reason) AS messages_received, count(reason) AS messages_rejected,
       date_trunc('second', max(received_at) FILTER (reason IS NULL)) AS last_message_at,
       coalesce(last(reason ORDER BY received_at, message_id) FILTER (reason IS NOT NULL), '')
           AS last_error
FROM checked_messages
GROUP BY topic
