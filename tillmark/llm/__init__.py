"""Text corpus preparation for language-model training: filtering, deduplication, mixing and token files.

Operators take documents with ``doc_id`` and ``text`` columns, and some also require ``lang`` or ``source``.
IDs may be null or duplicated. Other columns pass through unchanged, except that an output column overwrites
an input column of the same name. Nothing else in the library depends on this subpackage.
"""
