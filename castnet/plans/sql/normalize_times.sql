SELECT record_id, duration_seconds,
       printf('%02d:%02d:%02d', duration_seconds // 3600, duration_seconds // 60 % 60, duration_seconds % 60) AS clock_text,
       upload_day
FROM timed_records
