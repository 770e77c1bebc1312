"""Reusable DataFrame transformations for clickstream analysis.

Operators accept raw exports: duplicate rows are allowed and counted once. They do not hard-code
URLs, dates or campaign names; those belong to the reports in ``footfall.plans``.
"""
