"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables.  Operators never collect documents or
document groups on the driver.
"""
