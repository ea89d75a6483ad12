"""Turn messy CRM and ERP extracts into a validated star-schema warehouse with PySpark."""

__version__ = "0.1.0"
