"""Structured Streaming jobs that update stored tables as API responses and records arrive.

Responses can arrive days late and must still be processed, so no job sets a watermark. Each job
takes a streaming DataFrame and returns its writer; the caller sets the trigger and starts the query.
"""
