"""Steps of a training-data pipeline over text corpora.

Each module holds one step that takes and returns DataFrames; ``jobs`` applies them to the tables of
a data folder. Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``pages`` (page_id, url, html) and ``benchmark`` (item_id, text).
"""
