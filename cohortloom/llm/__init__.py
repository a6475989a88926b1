"""Operators that turn raw text into training data for language models.

Each operator takes a DataFrame and returns it with output columns added. An existing column with the same name as an
output column is replaced. All other columns pass through, regardless of their names.
"""

from cohortloom import errors
from cohortloom.runtime import pickle_module_by_value

pickle_module_by_value(__name__)
pickle_module_by_value(errors.__name__)
