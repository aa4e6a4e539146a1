"""Runnable jobs: each takes ``(spark, folder)`` for an inventory folder and returns a
DataFrame; jobs that publish write new snapshot folders and never modify their input."""
