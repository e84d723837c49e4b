"""Operators for preparing language-model training data: quality scoring,
near-duplicate detection, decontamination, mixing, language-model scores, token
counts and training files. Nothing else in the library imports this package."""
