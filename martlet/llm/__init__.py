"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its own general interface;
:mod:`martlet.llm.queries` applies them to the tables of a source folder.
"""
