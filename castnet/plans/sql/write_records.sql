SELECT unnest(['parquet', 'json']) AS file_format, url, scraped_at, title, author, accurate_views,
       performers, tags
FROM current_videos
