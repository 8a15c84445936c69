-- uses: checked_messages
SELECT message_id, reason, field_name, payload FROM checked_messages WHERE reason IS NOT NULL
