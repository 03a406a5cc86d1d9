"""The end-to-end feed jobs, one module per feed.

Each job is a function of ``(spark, data_dir)`` returning a DataFrame, where ``data_dir`` holds
the feed tables as ``<feed>.parquet``; ``run_*`` functions also write the job's outputs.
"""
