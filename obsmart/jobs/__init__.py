"""Warehouse batch jobs. Each job is safe to rerun and commits its changes atomically."""
