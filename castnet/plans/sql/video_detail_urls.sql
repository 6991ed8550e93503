SELECT lookup_id, page_url FROM looked_up_videos
