"""Streaming jobs that incrementally update a stored table as new files arrive.

Each entry point processes any new files and returns the table. Calling it again with the same `output` directory
resumes where it stopped. Rows can arrive months late and must still be included, so no job sets a watermark. The
queries are also stateless: state is kept in time-partitioned tables instead of the state store. Each micro-batch
first drops records it has already seen, then writes only the partitions affected by the remaining rows.
"""
