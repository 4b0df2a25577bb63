"""Sinks: versioned snapshot tables, append logs and the notification outbox."""

from keelson.sinks.versioned import VersionedTable

__all__ = ["VersionedTable"]
