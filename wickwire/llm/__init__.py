"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

Operators take a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Those named `with_...`
add their columns to every row, overwriting input columns of the same name and leaving all others unchanged.
"""
