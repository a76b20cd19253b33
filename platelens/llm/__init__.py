"""Operators that clean, screen and tokenize text corpora for language-model training."""
