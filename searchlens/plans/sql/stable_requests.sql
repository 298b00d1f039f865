SELECT * FROM req WHERE event_timestamp <= TIMESTAMP '2025-03-31 23:57:00'
