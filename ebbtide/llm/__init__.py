"""Prepare text corpora for language model training: filter, deduplicate, mix, tokenize and pack.

All operators use the same definitions. *Whitespace* means six ASCII characters: tab through
carriage return, plus space. A *word* is a run of non-whitespace characters. Null text is treated
as an empty string.
"""
