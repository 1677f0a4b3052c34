"""Visible text extraction from web pages."""
