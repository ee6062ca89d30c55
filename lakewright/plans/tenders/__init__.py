"""Pipelines that turn tender emails into quotes: intake, catalog matching and CRM payloads."""
