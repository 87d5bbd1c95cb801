"""Readers and writers: retail tables, JSON documents, exports and loads."""
