"""Text corpus preparation for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise,
null text is treated as empty, empty input gives empty output, and every row gets its own result, including
duplicate rows. Operators that add columns preserve the other input columns, but overwrite any that share
a name with an output column.
"""

from cyclelens.session import register_module_by_value

register_module_by_value(__name__)
