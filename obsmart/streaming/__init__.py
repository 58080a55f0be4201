"""Structured Streaming jobs. None uses a watermark, so late-arriving revisions are never dropped.

Each job starts a query and returns it. Without ``every`` the query processes all available data and stops; with
a trigger interval such as ``"5 minutes"`` it keeps running. On restart, it resumes from its checkpoint.
"""
