"""Business reports. ``source`` is a loaded warehouse or raw tables to derive a star schema from."""
