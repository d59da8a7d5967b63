"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, null
text is treated as empty, text is never truncated, each input row produces one output row, and empty input produces
empty output. Output columns overwrite input columns of the same name; other columns never affect
processing.
"""
