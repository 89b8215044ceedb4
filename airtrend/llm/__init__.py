"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface and one query function
``query(spark, tables_dir) -> DataFrame`` that applies it to a whole table.
Nothing outside this subpackage imports it.
"""
