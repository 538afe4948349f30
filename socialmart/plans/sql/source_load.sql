-- Every stored column's rows, values and distinct values; times compare by microsecond.
WITH cells AS (
  SELECT 'comments' AS table_name, unnest([{'c': 'id', 'v': id::VARCHAR}, {'c': 'content', 'v': content::VARCHAR}, {'c': 'author_id', 'v': author_id::VARCHAR}, {'c': 'post_id', 'v': post_id::VARCHAR}, {'c': 'created_at', 'v': epoch_us(created_at)::VARCHAR}]) AS cell
  FROM comments
  UNION ALL
  SELECT 'app_events' AS table_name, unnest([{'c': 'id', 'v': id::VARCHAR}, {'c': 'event_type', 'v': event_type::VARCHAR}, {'c': 'user_id', 'v': user_id::VARCHAR}, {'c': 'target_id', 'v': target_id::VARCHAR}, {'c': 'metadata', 'v': metadata::VARCHAR}, {'c': 'created_at', 'v': epoch_us(created_at)::VARCHAR}]) AS cell
  FROM app_events
  UNION ALL
  SELECT 'likes' AS table_name, unnest([{'c': 'id', 'v': id::VARCHAR}, {'c': 'user_id', 'v': user_id::VARCHAR}, {'c': 'post_id', 'v': post_id::VARCHAR}, {'c': 'created_at', 'v': epoch_us(created_at)::VARCHAR}]) AS cell
  FROM likes
  UNION ALL
  SELECT 'posts' AS table_name, unnest([{'c': 'id', 'v': id::VARCHAR}, {'c': 'content', 'v': content::VARCHAR}, {'c': 'author_id', 'v': author_id::VARCHAR}, {'c': 'created_at', 'v': epoch_us(created_at)::VARCHAR}]) AS cell
  FROM posts
  UNION ALL
  SELECT 'stg_users' AS table_name, unnest([{'c': 'user_id', 'v': id::VARCHAR}, {'c': 'username', 'v': username::VARCHAR}, {'c': 'display_name', 'v': display_name::VARCHAR}, {'c': 'created_at', 'v': epoch_us(created_at)::VARCHAR}]) AS cell
  FROM user_snapshots WHERE as_of = TIMESTAMP '2024-05-04'
)
SELECT table_name, cell.c AS column_name, count(*) AS row_count, count(cell.v) AS non_null,
       count(DISTINCT cell.v) AS distinct_values
FROM cells GROUP BY ALL
