"""Training-data operators over text and embedding tables.

Session notes, reports and other club texts are prepared as a training corpus:
language labels, near-copies, repeated passages, quality rules, personal data,
source mixing and token ids. Each module holds one operator; ``jobs`` applies
them to the tables of a folder.
"""
