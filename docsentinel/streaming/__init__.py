"""Structured Streaming versions of the validation, scoring and report jobs."""
