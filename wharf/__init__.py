"""wharf: a Spark library for warehouse work on staged files, tables and streams."""
