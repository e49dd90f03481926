"""Operators that prepare documents and conversations for language-model training."""
