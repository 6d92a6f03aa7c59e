"""Operators for preparing language-model training corpora: near duplicates, quality, language, secrets, tokens."""
