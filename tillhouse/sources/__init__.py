"""Data sources and sinks: landing directories, tables, documents and databases."""
