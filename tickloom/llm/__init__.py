"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take a DataFrame with `doc_id` and `text` columns. `queries` applies each one to a directory of tables.
"""
