SELECT DISTINCT record_id, href,
       (href LIKE '%/album/%') IS TRUE AS is_album,
       (href LIKE '%/photo/%') IS TRUE AS is_preview,
       (href LIKE '%cdn.example/pics/albums/%.jpg') IS TRUE AS is_photo,
       (href LIKE '%/star/%' OR href LIKE '%/model/%') IS TRUE AS is_profile,
       (href LIKE '%.cdn.example/%.jpg') IS TRUE AS is_profile_photo,
       (href LIKE '%/watch.php?key=%') IS TRUE AS is_video,
       (href LIKE '%.cdn.example/videos/%.jpg') IS TRUE AS is_video_thumb
FROM link_records
