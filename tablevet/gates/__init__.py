"""Data-quality gates that filter out invalid rows or reject a write when checks fail.

Each write is safe to retry after an interruption, and readers never see a partial write.
"""
