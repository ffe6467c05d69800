"""Reusable table operators: newest version per key, size-checked joins, graph walks."""
