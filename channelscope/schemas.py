"""Fixed schemas of the raw pages and of the star tables.

Raw pages are parsed with an explicit, all-nullable schema: fields outside it
are ignored, so new API fields never break a run. ``publishedAt`` is declared
as text so that it can be reported exactly as written and parsed leniently
(an unparsable time becomes NULL rather than marking the page corrupt).
``pageInfo`` is left out on purpose: nothing downstream uses it and its value
types differ between sources.
"""

from __future__ import annotations

_SIZE = "STRUCT<url: STRING, width: INT, height: INT>"
THUMBNAILS = f"STRUCT<`default`: {_SIZE}, medium: {_SIZE}, high: {_SIZE}>"

VIDEO_ITEM = (
    "STRUCT<kind: STRING, etag: STRING, id: STRING, "
    "snippet: STRUCT<publishedAt: STRING, channelId: STRING, title: STRING, description: STRING, "
    f"thumbnails: {THUMBNAILS}, channelTitle: STRING, tags: ARRAY<STRING>, categoryId: STRING, "
    "liveBroadcastContent: STRING, localized: STRUCT<title: STRING, description: STRING>>, "
    "contentDetails: STRUCT<duration: STRING, dimension: STRING, definition: STRING, caption: STRING, "
    "licensedContent: BOOLEAN, contentRating: MAP<STRING, STRING>, projection: STRING>, "
    "statistics: STRUCT<viewCount: STRING, likeCount: STRING, favoriteCount: STRING, commentCount: STRING>>"
)

CHANNEL_ITEM = (
    "STRUCT<kind: STRING, etag: STRING, id: STRING, "
    "snippet: STRUCT<title: STRING, description: STRING, customUrl: STRING, publishedAt: STRING, "
    f"thumbnails: {THUMBNAILS}>, "
    "contentDetails: STRUCT<relatedPlaylists: STRUCT<likes: STRING, uploads: STRING>>, "
    "statistics: STRUCT<viewCount: STRING, subscriberCount: STRING, hiddenSubscriberCount: BOOLEAN, "
    "videoCount: STRING>, "
    "brandingSettings: STRUCT<channel: STRUCT<title: STRING, description: STRING, keywords: STRING, "
    "unsubscribedTrailer: STRING, defaultLanguage: STRING, country: STRING>, "
    "image: STRUCT<bannerExternalUrl: STRING>>>"
)

VIDEO_PAGE = f"kind STRING, etag STRING, items ARRAY<{VIDEO_ITEM}>"
CHANNEL_PAGE = f"kind STRING, etag STRING, items ARRAY<{CHANNEL_ITEM}>"

# One landed file: where it landed, when, and its text.
LANDING_RECORD = "path STRING, landed_at TIMESTAMP, body STRING"

# The star tables, columns in load order.
VIDEOS_FACT = (
    "video_id STRING, views_count BIGINT, likes_count BIGINT, comments_count BIGINT, "
    "favourite_count BIGINT, datetime TIMESTAMP_NTZ"
)
VIDEOS_DIM = "video_id STRING, channel_id STRING, published_at TIMESTAMP_NTZ, title STRING"
CHANNELS_FACT = (
    "channel_id STRING, view_count BIGINT, subscriber_count BIGINT, video_count BIGINT, "
    "title STRING, datetime TIMESTAMP_NTZ"
)
CHANNELS_DIM = "channel_id STRING, channel_title STRING, channel_description STRING"

VIDEO_FACT_COLUMNS = ["video_id", "views_count", "likes_count", "comments_count", "favourite_count", "datetime"]
VIDEO_COUNTERS = ["views_count", "likes_count", "comments_count", "favourite_count"]
VIDEO_DIM_COLUMNS = ["video_id", "channel_id", "published_at", "title"]
CHANNEL_FACT_COLUMNS = ["channel_id", "view_count", "subscriber_count", "video_count", "title", "datetime"]
CHANNEL_COUNTERS = ["view_count", "subscriber_count", "video_count"]
CHANNEL_DIM_COLUMNS = ["channel_id", "channel_title", "channel_description"]
