"""The interval job: builds a raw log of fetched files, staged trips and a daily report per window.

It uses different trip keys and payment type names from the warehouse, and shares no tables with it.
"""
