"""Incremental and streaming maintenance of the clean events and the reports."""
