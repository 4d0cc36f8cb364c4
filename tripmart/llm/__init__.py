"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Operators return one row per input row. Duplicates are kept, and empty input gives empty output.
- Null text is treated as empty, and text is never truncated.
- Ids need not be unique. Where their order matters, null ids sort last.
- Output columns overwrite input columns of the same name. All others pass through unchanged.

Nothing else in the library depends on this package.
"""

from tripmart.session import register_module_by_value

register_module_by_value(__name__)
