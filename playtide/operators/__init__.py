"""DataFrame transformations that never read the system clock or write to tables.

Operators that take ``snapshots`` accept either the raw history, with ``snapshot_id`` and
duplicate keys, or a deduplicated DataFrame without that column.
"""
