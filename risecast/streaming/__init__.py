"""Structured Streaming jobs that incrementally update the batch outputs as new input arrives."""
