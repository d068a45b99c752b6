"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents (`doc_id`, `text`, and where needed `lang` and `source`) or of
embeddings. Unless documented otherwise, null text is treated as empty, empty input produces empty
output, other columns pass through unchanged, and an input column with the same name as an output
column is overwritten.
"""
