"""Skew-tolerant DataFrame operators with no CRM- or ERP-specific logic."""
