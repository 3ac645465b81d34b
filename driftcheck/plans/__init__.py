"""Composed plans: from the landed tables of a folder to each result.

``audit.Audit`` builds the shared chain lazily; the other modules hold one
function per query taking ``(spark, root)``, where ``root`` is the folder of
landed tables.
"""
