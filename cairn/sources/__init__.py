"""Reading feeds and storing warehouse tables."""

from cairn.sources.feeds import feed_path, read_feed, read_feeds
from cairn.sources.store import TableStore

__all__ = ["TableStore", "feed_path", "read_feed", "read_feeds"]
