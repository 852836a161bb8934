"""Incremental processing of newly arrived bronze snapshots."""

from vendora.streaming.incremental import process_new_snapshots

__all__ = ["process_new_snapshots"]
