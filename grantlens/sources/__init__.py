"""Readers and writers: declared table schemas, CSV, JSON documents, JDBC,
legacy flat exports, curated ingestion and idempotent merges."""
