"""Text preprocessing operators for language model training. See README.md in this directory.

Documents are rows with an integer `doc_id` and a `text` column. Nothing else in the library
depends on this package.
"""
