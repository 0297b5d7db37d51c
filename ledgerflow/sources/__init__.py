"""Scans and sinks: declared-schema table reads, files, JDBC and generated tables."""
