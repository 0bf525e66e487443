"""Operators that prepare text and embeddings as training data for language models.

Each module holds one operator on DataFrames; `queries` applies them to the
tables of a data folder. Shared pieces: `text` (words and byte windows as
arrays), `store` (intermediates on shared storage), `components`.
"""
