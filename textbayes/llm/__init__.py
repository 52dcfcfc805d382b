"""Preparing text for language-model training: one module per operation.

Each module has a general operator (any DataFrame with the columns it names)
and a query function of ``(spark, tables_dir)`` that applies it to the whole
``documents``, ``pages`` or ``benchmark`` table with production parameters.
Columns that an operator does not name are ignored or passed through, whatever
they are called.
"""
