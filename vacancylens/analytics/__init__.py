"""Labour market analytics over the star schema, posting history and snapshot records.

Unpartitioned windows are used only on aggregates with one row per label, calendar day or run,
whose size does not grow with the number of postings.
"""
