"""DuckDB SQL stating the star tables over the archived page tables.

Used as an independent statement of what the Spark jobs compute: the tests
run these queries in DuckDB over the same Parquet tables (registered as views
under their table names) and compare results. The constants are composed from
one common block of CTEs so each statement is complete on its own.
"""

# Run time of a page file, counter text to BIGINT, and the four star tables as CTEs.
STAR_CTES_SQL = r"""
WITH vp_items AS (
  SELECT try_strptime(NULLIF(regexp_extract(path, '([0-9]{14})\.json$', 1), ''), '%Y%m%d%H%M%S') AS datetime,
         unnest(items) AS it
  FROM video_pages
), cp_items AS (
  SELECT try_strptime(NULLIF(regexp_extract(path, '([0-9]{14})\.json$', 1), ''), '%Y%m%d%H%M%S') AS datetime,
         unnest(items) AS it
  FROM channel_pages
), vf_bag AS (
  SELECT it.id AS video_id,
         CASE WHEN regexp_full_match(trim(it.statistics.viewCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.viewCount) AS BIGINT) END AS views_count,
         CASE WHEN regexp_full_match(trim(it.statistics.likeCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.likeCount) AS BIGINT) END AS likes_count,
         CASE WHEN regexp_full_match(trim(it.statistics.commentCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.commentCount) AS BIGINT) END AS comments_count,
         CASE WHEN regexp_full_match(trim(it.statistics.favoriteCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.favoriteCount) AS BIGINT) END AS favourite_count,
         datetime
  FROM vp_items
), cf_bag AS (
  SELECT it.id AS channel_id,
         CASE WHEN regexp_full_match(trim(it.statistics.viewCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.viewCount) AS BIGINT) END AS view_count,
         CASE WHEN coalesce(it.statistics.hiddenSubscriberCount, false) THEN NULL
              WHEN regexp_full_match(trim(it.statistics.subscriberCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.subscriberCount) AS BIGINT) END AS subscriber_count,
         CASE WHEN regexp_full_match(trim(it.statistics.videoCount), '[+-]?[0-9]+') THEN TRY_CAST(trim(it.statistics.videoCount) AS BIGINT) END AS video_count,
         it.brandingSettings.channel.title AS title,
         datetime
  FROM cp_items
), vd_items AS (
  SELECT it.id AS video_id, it.snippet.channelId AS channel_id,
         timezone('UTC', it.snippet.publishedAt) AS published_at, it.snippet.title AS title, datetime
  FROM vp_items
), cd_items AS (
  SELECT it.id AS channel_id, it.brandingSettings.channel.title AS channel_title,
         it.brandingSettings.channel.description AS channel_description, datetime
  FROM cp_items
), videos_fact AS (
  SELECT video_id, views_count, likes_count, comments_count, favourite_count, datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id, datetime
      ORDER BY views_count DESC NULLS LAST, likes_count DESC NULLS LAST,
               comments_count DESC NULLS LAST, favourite_count DESC NULLS LAST) AS rn
    FROM vf_bag WHERE video_id IS NOT NULL) WHERE rn = 1
), channels_fact AS (
  SELECT channel_id, view_count, subscriber_count, video_count, title, datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id, datetime
      ORDER BY view_count DESC NULLS LAST, subscriber_count DESC NULLS LAST,
               video_count DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM cf_bag WHERE channel_id IS NOT NULL) WHERE rn = 1
), videos_dim AS (
  SELECT video_id, channel_id, published_at, title FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id
      ORDER BY datetime DESC NULLS LAST, title DESC NULLS LAST, channel_id DESC NULLS LAST,
               published_at DESC NULLS LAST) AS rn
    FROM vd_items WHERE video_id IS NOT NULL) WHERE rn = 1
), channels_dim AS (
  SELECT channel_id, channel_title, channel_description FROM (
    SELECT *, row_number() OVER (PARTITION BY channel_id
      ORDER BY datetime DESC NULLS LAST, channel_title DESC NULLS LAST,
               channel_description DESC NULLS LAST) AS rn
    FROM cd_items WHERE channel_id IS NOT NULL) WHERE rn = 1
), video_stats AS (
  SELECT video_id, views_count, likes_count, comments_count, favourite_count, datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY datetime DESC NULLS LAST) AS rn
    FROM videos_fact) WHERE rn = 1
), enriched AS (
  SELECT f.video_id, f.views_count, f.likes_count, f.comments_count, f.favourite_count, f.datetime,
         d.channel_id, d.published_at, d.title
  FROM videos_fact f LEFT JOIN videos_dim d ON f.video_id = d.video_id
)
"""


def star_sql(select: str) -> str:
    """A complete statement: the star CTEs followed by ``select``."""
    return STAR_CTES_SQL + select
