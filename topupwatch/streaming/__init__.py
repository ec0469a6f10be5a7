"""Structured Streaming jobs.

Each ``start_*`` function takes a message stream (see :mod:`topupwatch.sources.messages`), an output
store and a :class:`~topupwatch.streaming.runtime.Run`, and returns the running query. A job
restarted from the same checkpoint resumes without losing or double-counting messages.
"""
