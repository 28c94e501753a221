"""Continuous loading of intake uploads with Structured Streaming."""

from cohortlens.streaming.intake_stream import intake_schema, read_intake_table, start_intake_stream

__all__ = ["intake_schema", "read_intake_table", "start_intake_stream"]
