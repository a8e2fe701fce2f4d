"""Reusable DataFrame operators: version resolution, size-checked joins, graph walks."""
