"""Structured Streaming forms of the daily loads."""

from tenderflow.streaming.incremental import DailyContactsStream, IncrementalLoad, SeenRows
from tenderflow.streaming.landing import FeedLanding

__all__ = ["DailyContactsStream", "FeedLanding", "IncrementalLoad", "SeenRows"]
