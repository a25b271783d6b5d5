"""DataFrame -> DataFrame operators over readings and landed payloads."""
