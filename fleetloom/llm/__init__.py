"""Prepare a text corpus for language model training: filtering, deduplication, mixing and tokenisation.

Documents are rows with `doc_id` and `text` columns. Throughout this package, null text is treated as
empty, and words are delimited by ASCII whitespace.
"""

from fleetloom.session import pickle_module_by_value

pickle_module_by_value(__name__)
