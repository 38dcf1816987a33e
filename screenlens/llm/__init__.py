"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them."""
