"""Readers of landed exports, event feeds and live ERP sources."""

from keelson.sources.landing import MODELS, RECORD_TABLES, Landing, stream_reader, table_path

__all__ = ["MODELS", "RECORD_TABLES", "Landing", "stream_reader", "table_path"]
