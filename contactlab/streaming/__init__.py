"""Structured Streaming jobs over the score feed and landing CSV files.

Every job keeps its progress in a checkpoint folder, so it can be stopped at
any point and started again: each input file is read exactly once and each
micro-batch is either committed whole or replayed.  Every output is a file
sink in append mode, committed exactly once through the sink's own log;
nothing written is rewritten or removed.  Aggregations close their windows
with event-time (or arrival-time) watermarks, so state stays bounded.
"""
