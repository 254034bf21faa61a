"""Streaming jobs: the purchase log and recommendation requests as streams.

Both read Parquet files as they arrive in a folder, keep their progress in a
checkpoint folder so a stopped job resumes without loss or double counting,
and write tables one micro-batch at a time (see :mod:`.batch_table`).
"""
