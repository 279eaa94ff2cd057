"""Streaming jobs over the files that land in the input tables.

By default, each job processes all available data and returns its output table. If `every` is set, it keeps
running with that trigger interval. The checkpoint is stored in `output_dir` alongside the tables, so a later
call resumes where the previous one stopped. `files_per_batch` limits the number of files per micro-batch.

Quotes can arrive days late and must still be counted, which a watermark cannot support with bounded memory.
Most jobs therefore keep their state in their own table, and each batch rewrites only the affected date partitions.
"""
