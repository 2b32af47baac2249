"""Operators that prepare training text: cleaning, matching, scoring and tokenising documents."""
