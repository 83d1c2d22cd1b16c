"""Ingest sources other than the bulk export: CSV deliveries, XML downloads, API responses and another database.

Parsers return valid and rejected rows together, so each payload is parsed only once. A rejected row has a
``reason`` and retains the raw ``body``; ``staging.stage`` routes valid and rejected rows to their own tables.
"""
