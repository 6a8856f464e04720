"""Structured Streaming versions of the jobs, reading from file sources.

Each `start_` function takes a streaming DataFrame and returns the running query. By default the
query processes all available data and stops, which suits a daily schedule; `trigger_interval` keeps it
running. A query restarted with the same checkpoint resumes, and batch replays are idempotent.
"""
