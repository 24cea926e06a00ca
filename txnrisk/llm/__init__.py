"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for an overview of the operators.
"""
