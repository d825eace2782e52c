"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators handle edge cases the same way: null text is treated as
empty, text is never truncated, each duplicate row gets a result, empty input produces empty output,
and output columns overwrite input columns of the same name.
"""

from reportdock.tasks import pickle_module_by_value

pickle_module_by_value(__name__)
