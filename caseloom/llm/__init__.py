"""Operators that prepare a text corpus for training a language model.

Documents are rows with ``doc_id`` and ``text``; web pages have ``page_id``, ``url`` and ``html``.
Unless an operator documents otherwise:

- it returns one row per input row, including duplicates, and no rows for an empty table;
- null text is treated as empty, and text of any length is processed without truncation;
- IDs may be null or duplicated, and null IDs sort last;
- other input columns are ignored, regardless of name. Those listed in ``carry`` are passed through
  unless the result has a column of the same name. The ``drop_*`` functions return exactly the
  input columns.
"""

from caseloom.session import pickle_module_by_value

pickle_module_by_value(__name__)
