"""Structured Streaming forms of the incremental jobs, and the tables that they and the marts use."""
