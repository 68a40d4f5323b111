"""Operators that prepare web text for language-model training.

Each module holds one operator with a general interface and one query of
``(spark, base)`` that applies it to a whole stored table. Nothing else in the
library depends on this subpackage.
"""
