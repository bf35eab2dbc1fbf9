"""Training data preparation for language models: filtering, deduplication, mixing, search and token output.

Operators take a DataFrame of documents (`doc_id`, `text`), vectors (`vec_id`, `embedding`) or pages (`url`). Extra
columns never affect the result, whatever their names. Output columns overwrite input columns of the same name.
"""
