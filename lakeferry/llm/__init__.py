"""Operators that turn a web crawl into training data for language models. See this package's README for usage."""
