"""Structured Streaming jobs that keep results current as rows and files arrive.

Each job reads a folder of arriving Parquet files, keeps its state in a
checkpoint folder and makes each micro-batch's result visible in one step, so
a batch replayed after a restart adds nothing twice.
"""
