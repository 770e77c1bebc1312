"""Incrementally updated tables whose update cost scales with the size of the input batch.

Batches may overlap, be replayed or arrive out of order. Each table has its own directory.
"""
