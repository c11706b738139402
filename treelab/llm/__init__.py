"""Turn a raw text corpus into training data for language models.

A *document table* has an integer `doc_id` column and a `text` column. Unless an operator documents
otherwise, null text is treated as empty, other columns are ignored regardless of name, every input
row produces its own result (including duplicate rows and null ids), and empty input produces empty
output. A *word* is a run of characters other than ASCII whitespace.
"""
