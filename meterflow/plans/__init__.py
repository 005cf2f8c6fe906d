"""Runnable jobs over a data folder, and the multi-step refreshes and incremental loads built from operators."""
