"""Structured Streaming jobs over a message topic.

Every job takes a streaming message frame (see `vitalspark.sources.topic`), a checkpoint
folder and an output folder, and returns the started `StreamingQuery`. Restarting a job with
the same checkpoint resumes where it stopped: file sinks commit through their metadata log,
and `foreachBatch` sinks write each micro-batch to its own folder with overwrite, so a
replayed batch replaces its earlier attempt instead of adding to it.
"""
