"""Streaming jobs. Each takes a session and an input directory, incrementally updates a table, and returns it.

By default, a job processes all available files and then stops. When restarted with the same
``output_dir``, it resumes from its checkpoint. Set ``settings.streams.trigger_seconds`` to keep it running.

No job uses a watermark, so ratings and retried requests are handled the same however late they arrive.
"""
