"""Jobs that turn raw web text into language-model training data.

Each module holds one operator with a general DataFrame interface; ``queries`` applies them to the
tables of a folder. Nothing else in the library imports this subpackage.
"""
