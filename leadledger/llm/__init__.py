"""Text corpus preparation for language model training.

The operators take a DataFrame with a bigint `doc_id` and a string `text`. Nothing else in the
library depends on this package.
"""
