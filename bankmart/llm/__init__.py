"""Operators that turn raw documents and web pages into training data for language models.

Shared conventions:

* Documents are rows with an integer ID and a text column, by default ``doc_id`` and ``text``.
* Words are delimited by ASCII whitespace, unless stated otherwise.
* Operators that add columns overwrite input columns of the same name and pass the rest through.
* Operators may scan their input more than once, so pass a materialized table.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
