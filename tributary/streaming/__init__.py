"""Structured Streaming sinks, workspaces and job runners."""

from tributary.streaming.workspace import new_run_folder, shared_folder

__all__ = ["new_run_folder", "shared_folder"]
