"""Runnable jobs: each reads from an input path, writes its output and logs its progress."""
