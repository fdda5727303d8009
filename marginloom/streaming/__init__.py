"""Streaming tables that are updated as export files arrive.

Rows can arrive months late and all affect financial totals, so no stream here uses a watermark. Each
converges to exactly the batch result, regardless of arrival order, batching and restarts.
"""
