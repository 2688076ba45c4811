"""Incremental jobs on Structured Streaming: file sources, checkpoints and restartable sinks."""
