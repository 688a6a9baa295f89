"""Readers with declared schemas: event tables, broker-style messages, text
folders and user-written sources."""
