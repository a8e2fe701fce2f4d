"""Input schemas and readers, current-row inputs, table stores and extract helpers."""
