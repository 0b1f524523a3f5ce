"""Operators that prepare text, web pages and vectors for model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to a folder of tables. Nothing else in the library
imports this subpackage.
"""
