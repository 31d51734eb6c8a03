"""Operators for building text corpora: filters, near-duplicate and benchmark checks, tokenization,
vector search, page extraction and language-model scores."""
