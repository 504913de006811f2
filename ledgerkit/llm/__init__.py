"""Operators that prepare text corpora for training: cleaning, filtering, de-duplication, tokenising."""
