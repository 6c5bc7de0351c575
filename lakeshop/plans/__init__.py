"""Runnable jobs of (spark, data folder), and reference SQL for their results."""
