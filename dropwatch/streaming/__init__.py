"""Structured Streaming jobs over a landing folder of submission exports.

Each export run drops new Parquet files into a landing folder; the jobs read it
with `readStream` and keep their progress in a checkpoint folder.  Every
micro-batch appends the rows that it changed, with its number, to a Parquet folder,
and readers take the newest row of each key.  Spark repeats a batch with the same
number and the same input after a stop, so a repeated batch adds nothing new.
"""
