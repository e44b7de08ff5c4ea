"""Analyses implemented as DataFrame transformations.

Monetary amounts and volumes are exact decimals in all results. Ratios and statistics are doubles.
"""
