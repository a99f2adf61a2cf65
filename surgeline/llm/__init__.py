"""Operators that clean and measure text corpora for language-model training.

Each module holds one operator on a documents table (an id column and a text column); ``queries``
applies them to a folder of tables with production parameters.
"""
