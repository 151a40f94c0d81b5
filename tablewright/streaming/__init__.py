"""Structured Streaming jobs that keep warehouse tables up to date.

Each ``maintain_*`` function takes any streaming DataFrame and returns the running query. A
``stream_*`` job runs it on a table from the input directory and returns the stored result once
all available data is processed. No watermark is used, so late-arriving rows are never dropped.
"""
