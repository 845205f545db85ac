"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and packing.

Operators read the columns `doc_id` and `text`, or `vec_id` and `embedding`. Columns added by an operator
overwrite input columns of the same name, and all other columns pass through unchanged.
"""
