SELECT 'vertex' AS element_kind, label AS element_type, label || ':' || name AS src, '' AS dst, caption
FROM (
    SELECT 'Video' AS label, url AS name, nullif(title, '') AS caption FROM current_videos
    UNION SELECT 'Performer', slug, slug FROM all_performers
    UNION SELECT 'Category', category, category FROM video_categories
    UNION SELECT 'Tag', tag, tag FROM video_tags
    UNION SELECT 'Author', author, author FROM current_videos WHERE author <> ''
)
UNION ALL SELECT 'edge', 'APPEARS_IN', 'Performer:' || slug, 'Video:' || url, NULL FROM credits
UNION ALL SELECT 'edge', 'UPLOADED', 'Author:' || author, 'Video:' || url, NULL FROM current_videos WHERE author <> ''
UNION ALL SELECT 'edge', 'IN_CATEGORY', 'Video:' || url, 'Category:' || category, NULL FROM video_categories
UNION ALL SELECT 'edge', 'HAS_TAG', 'Video:' || url, 'Tag:' || tag, NULL FROM video_tags
