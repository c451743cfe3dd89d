"""Text corpus preparation for language model training: filtering, deduplication, search, tokenisation and packing.

Document operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise, other
columns are passed through, and an output column replaces an input column of the same name. Nothing else in the
library depends on this package.
"""
