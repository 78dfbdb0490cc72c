SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY notification_id) AS entry_no, notification_id,
       event_type, message, "timestamp" AS notified_at, is_read,
       count(*) FILTER (NOT is_read) OVER (PARTITION BY user_id) AS unread_count
FROM notification
