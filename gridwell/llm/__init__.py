"""Text-corpus preparation: archives, filters, near-duplicate detection, search, redaction and packing.

Each module holds one operator with its own general interface on DataFrames.
The queries over a folder of tables are in ``gridwell.llm.queries``.
"""
