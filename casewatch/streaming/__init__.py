"""Landed extract files as they arrive: loading and profiling with Structured Streaming."""

from casewatch.streaming.ingest import ExtractStream
from casewatch.streaming.profiles import FileProfiles

__all__ = ["ExtractStream", "FileProfiles"]
