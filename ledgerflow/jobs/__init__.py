"""Runnable jobs: each reads the extracts from a folder and returns its result.

Every function takes ``(spark, tables_dir)`` plus keyword parameters with
the defaults of the monthly run, so it can be scheduled or called from a
notebook.  Jobs whose work includes writing accept an output folder; when
none is given they write under the session's checkpoint folder.
"""
