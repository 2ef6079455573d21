"""Streaming jobs that incrementally update an output table as files arrive.

Each takes the same arguments as a batch job, processes any new files and returns its table.
Progress is checkpointed in the output directory, so a rerun, even after an interruption, neither
loses nor duplicates rows. There are no watermarks, so late data is never dropped.
"""
