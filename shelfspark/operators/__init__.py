"""Relational operators of each subject area, as DataFrame -> DataFrame functions."""
