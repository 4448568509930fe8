"""Text corpus preprocessing for language-model training: filtering, deduplication, mixing and tokenisation.

The operators take and return DataFrames; ``jobs`` applies each to a directory of tables. Nothing else in the
library depends on this package.
"""
