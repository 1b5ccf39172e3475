"""Inputs and storage: landing tables, Bronze payloads, Silver/Gold tables."""
