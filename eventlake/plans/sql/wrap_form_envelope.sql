-- Each non-null body form-encoded as a send-message envelope (space as '+', '~' and '*' per form encoding).
SELECT message_id, receive_count,
       'Action=SendMessage&MessageBody=' || replace(replace(replace(url_encode(body), '%20', '+'), '~', '%7E'), '%2A', '*') AS envelope
FROM queue_messages WHERE body IS NOT NULL
