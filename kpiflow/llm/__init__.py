"""Operators for preparing language-model training data from crawled pages and documents."""
