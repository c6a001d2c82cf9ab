"""End-to-end batch jobs that chain operators, sources and sinks."""
