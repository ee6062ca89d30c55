"""Retrieval jobs: indexing, vector search and retrieval-augmented generation (RAG)."""
