"""Text corpus preprocessing for language model training.

Each module provides one operator, implemented as DataFrame functions, and a query that applies it
to a data directory. A *document* is a row with an integer ``doc_id`` and a ``text``; some operators
also read its ``source``.

All operators handle edge cases consistently. Null text is treated as empty. IDs may be null or
duplicated, and duplicate rows are counted separately. Text is never truncated. Empty input produces
empty output. Extra columns are passed through or ignored, and are overwritten by output columns of
the same name.
"""
