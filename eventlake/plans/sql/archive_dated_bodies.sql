-- Every delivery with its arrival year, month and day as zero-padded text.
SELECT strftime(timezone('UTC', arrival_ts), '%Y') AS yyyy, strftime(timezone('UTC', arrival_ts), '%m') AS mm, strftime(timezone('UTC', arrival_ts), '%d') AS dd,
       message_id, timezone('UTC', arrival_ts) AS arrival_ts, body
FROM queue_messages
