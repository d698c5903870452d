"""Text preparation for language model training: identification, cleaning, deduplication, tokenization and archiving.

The subpackage is optional: nothing else in the library imports it.

Operators that annotate documents return one row per input row, including duplicates, and pass other columns
through. An input column with the same name as an output column is overwritten; no other names are reserved.
"""
