"""File and object names of landed pages.

Page files are recognised by an anchored suffix of their base name, never by a
substring: a handle may itself contain ``video`` or ``channel``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelscope.functions.stamps import stamp_time

# Base names of page files: <handle>_video_page_<page>_<stamp>.json and <handle>_channel_<stamp>.json.
VIDEO_PAGE_NAME = r"^(.*)_video_page_([0-9]+)_([0-9]{14})\.json$"
CHANNEL_PAGE_NAME = r"^(.*)_channel_([0-9]{14})\.json$"

# Folder names and name suffixes of the processed CSV outputs of each page kind.
PROCESSED_OUTPUTS = {
    "video": (("video_fact", "_video_fact_page_"), ("video_dim", "_video_dim_page_")),
    "channel": (("channel_fact", "_channel_fact_"), ("channel_dim", "_channel_dim_")),
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The text after the last ``/`` of a path."""
    return F.substring_index(_col(path), "/", -1)


def page_entity(path: Column | str) -> Column:
    """``'video'`` or ``'channel'`` by the base name's suffix, else NULL."""
    name = base_name(path)
    return F.when(name.rlike(VIDEO_PAGE_NAME), F.lit("video")).when(
        name.rlike(CHANNEL_PAGE_NAME), F.lit("channel")
    )


def page_handle(path: Column | str) -> Column:
    """The handle: the base name's text before its page suffix."""
    name = base_name(path)
    return F.when(name.rlike(VIDEO_PAGE_NAME), F.regexp_extract(name, VIDEO_PAGE_NAME, 1)).when(
        name.rlike(CHANNEL_PAGE_NAME), F.regexp_extract(name, CHANNEL_PAGE_NAME, 1)
    )


def page_number_text(path: Column | str) -> Column:
    """The page digits of a video page file, exactly as written; NULL otherwise."""
    name = base_name(path)
    return F.when(name.rlike(VIDEO_PAGE_NAME), F.regexp_extract(name, VIDEO_PAGE_NAME, 2))


def page_number(path: Column | str) -> Column:
    """The page number of a video page file as an integer; NULL otherwise."""
    return page_number_text(path).try_cast("int")


def route_stamp(path: Column | str) -> Column:
    """The stamp of a routed page file (video or channel), as text."""
    name = base_name(path)
    return F.when(name.rlike(VIDEO_PAGE_NAME), F.regexp_extract(name, VIDEO_PAGE_NAME, 3)).when(
        name.rlike(CHANNEL_PAGE_NAME), F.regexp_extract(name, CHANNEL_PAGE_NAME, 2)
    )


def channel_handle(items: Column | str) -> Column:
    """The handle a channel page belongs to: its first item's ``customUrl`` without ``@``.

    NULL when the page has no items or the first item has no custom URL.
    """
    first = F.get(_col(items), 0)
    return F.replace(first["snippet"]["customUrl"], F.lit("@"), F.lit(""))


def raw_object_name(handle: Column, entity: str, stamp: Column, page: Column | None = None) -> Column:
    """The object name a fetch run gives a page: ``<handle>_<entity>[_<page>]_<stamp>``."""
    parts = [handle, F.lit(f"_{entity}_")]
    if page is not None:
        parts += [page.cast("string"), F.lit("_")]
    return F.concat(*parts, stamp)


def processed_object_key(path: Column | str, folder: str) -> Column:
    """The dated object key of one processed CSV output of a page file.

    ``ProcessedData/<yyyy/MM/dd of the stamp>/<folder>/<name>.csv``, where the
    name is the page's base name with only its page suffix rewritten for the
    output folder. NULL when the file is not routed or its stamp is no real time.
    """
    name = base_name(path)
    entity = "video" if folder.startswith("video") else "channel"
    suffix = dict(PROCESSED_OUTPUTS[entity])[folder]
    if entity == "video":
        handle = F.regexp_extract(name, VIDEO_PAGE_NAME, 1)
        stamp = F.regexp_extract(name, VIDEO_PAGE_NAME, 3)
        rewritten = F.concat(handle, F.lit(suffix), F.regexp_extract(name, VIDEO_PAGE_NAME, 2), F.lit("_"), stamp)
        matches = name.rlike(VIDEO_PAGE_NAME)
    else:
        handle = F.regexp_extract(name, CHANNEL_PAGE_NAME, 1)
        stamp = F.regexp_extract(name, CHANNEL_PAGE_NAME, 2)
        rewritten = F.concat(handle, F.lit(suffix), stamp)
        matches = name.rlike(CHANNEL_PAGE_NAME)
    when = stamp_time(stamp)
    key = F.concat(
        F.lit("ProcessedData/"),
        F.date_format(when, "yyyy/MM/dd"),
        F.lit(f"/{folder}/"),
        rewritten,
        F.lit(".csv"),
    )
    return F.when(matches & when.isNotNull(), key)
