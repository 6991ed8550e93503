WITH uses AS (SELECT *, count(*) OVER (PARTITION BY tag) AS videos FROM video_tags)
SELECT a.tag AS tag_name,
       CAST(row_number() OVER (PARTITION BY a.tag ORDER BY count(*) DESC, b.tag) AS INTEGER) AS seq,
       b.tag AS related_tag, count(*) AS shared_videos,
       count(*) * (SELECT count(*) FROM current_videos) / (a.videos * b.videos) AS lift
FROM uses a JOIN uses b ON a.url = b.url AND a.tag <> b.tag
GROUP BY a.tag, b.tag, a.videos, b.videos
QUALIFY seq <= 10
