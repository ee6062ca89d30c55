"""Ingestion jobs for spreadsheets, change data capture (CDC) and relational databases."""
