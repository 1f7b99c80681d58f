"""Import jobs that convert each raw format to the common tables.

Each format has a function that converts its raw rows to *looks*, one row per trial every 25 ms.
``delivery`` provides the corresponding trial metadata, and ``common_tables`` uses both to build,
write and validate the common tables with the same logic for all formats.
"""
