"""Text preprocessing for language model training: extraction, filtering, deduplication and packing.

The operators take and return DataFrames; `jobs` applies each of them to a directory of tables. The
rest of the library does not depend on this package.
"""
