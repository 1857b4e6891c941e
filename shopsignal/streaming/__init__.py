"""Structured Streaming jobs that incrementally update tables as events arrive.

Each job stores its output table and checkpoint in one ``folder``. When restarted with that folder, it processes
only new files. Without ``every_seconds``, a job processes all available data and returns the table;
with it, the job keeps running at that trigger interval.

There is no watermark: late events are never dropped, so results do not depend on arrival order.
"""
