"""Publish/subscribe topic filters with single- and multi-level wildcards."""

from __future__ import annotations

from pyspark.sql import Column


def _quote(level: str) -> str:
    return "\\Q" + level.replace("\\E", "\\E\\\\E\\Q") + "\\E" if level else ""


def topic_filter_regex(topic_filter: str) -> str:
    """Anchored regular expression for a topic filter.

    Levels are separated by '/'. '+' matches exactly one level (possibly empty); '#' as
    the last level matches the parent level and any number of levels below it; any
    other level must be equal, case-sensitive.
    """
    levels = topic_filter.split("/")
    if levels[-1] == "#":
        head = levels[:-1]
        if not head:
            return "(?s)^.*\\z"
        body = "/".join("[^/]*" if lv == "+" else _quote(lv) for lv in head)
        return f"(?s)^{body}(/.*)?\\z"
    body = "/".join("[^/]*" if lv == "+" else _quote(lv) for lv in levels)
    return f"(?s)^{body}\\z"


def matches_topic(topic: Column, topic_filter: str) -> Column:
    return topic.rlike(topic_filter_regex(topic_filter))
