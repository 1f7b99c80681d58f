"""Streaming jobs that incrementally update stored tables.

Rows can be duplicated or arrive months late, and each must be counted exactly once. No watermark
allows that, and a state store without one grows unbounded. These jobs therefore keep their state in
compact tables alongside their output, and a micro-batch reads only the partitions it affects. Each
micro-batch is one labelled commit, so a batch that Spark replays after a restart is skipped.
"""
