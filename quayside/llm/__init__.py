"""Operators that prepare a text corpus for training language models. Nothing else in the library imports them.

All operators process whole texts and treat null text as an empty string. Output columns overwrite input columns
of the same name; all other input columns pass through unchanged, regardless of their names.
"""
