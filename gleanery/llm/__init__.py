"""Operators that prepare a text corpus for training a language model.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Each operator reads only its documented
columns, so other columns may have any name. Operators that filter or rewrite documents pass those columns through
unchanged. Each docstring describes how nulls, ties and duplicate rows are handled; an empty input always produces
an empty result with the usual schema.

Texts are never truncated. A task holds one full text in memory at a time, and operators that split it into words
or lines need about twenty times its size: 1 GB per Python worker supports texts of up to 50 MB.
"""
