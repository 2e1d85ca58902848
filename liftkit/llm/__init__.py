"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and the job
``(spark, data_dir) -> DataFrame`` that applies it to a whole table.  Nothing
else in the library imports this subpackage.
"""
