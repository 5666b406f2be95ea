"""Training corpus preparation for language models. Nothing else in the library depends on this subpackage.

Documents are rows with ``doc_id`` and ``text``, and for some operators ``lang`` or ``source``. Other
columns are passed through, except that an output column replaces an input column of the same name.
"""
