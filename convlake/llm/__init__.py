"""Operators for preparing language-model training text. Nothing else in the library depends on them."""
