"""Operators that turn a text corpus into training data for language models.

Each module holds one operator with its general interface and the job that
applies it to the tables of a folder. Nothing else in the library imports
this package.
"""
