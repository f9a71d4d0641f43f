"""Text preprocessing for language models: scoring, deduplicating, encoding and packing documents.

Every operator takes a DataFrame with an integer `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as an empty string, and text of any length is processed without truncation;
- every input row produces a result, including duplicates and rows with a null id, and empty input gives empty output;
- other columns are ignored regardless of name, and functions that return documents pass them through unchanged.
"""
