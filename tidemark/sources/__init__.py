"""Readers and writers: landed tables, connector records, BI API dumps, the shared work folder."""
