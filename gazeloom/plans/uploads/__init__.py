"""Jobs that ingest files uploaded by labs into tables.

Files are read from nested folders or from a table; see ``sources.files.read_uploads``. An invalid
file never fails a job, and jobs that write tables record it in ``set_aside`` with the rejection
reason. Each file is stored in a single input cell, so per-file window partitions are bounded.
"""
