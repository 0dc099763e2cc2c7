"""Composed plans: the scheduled report and its corrected forms, publishing, and runnable jobs."""
