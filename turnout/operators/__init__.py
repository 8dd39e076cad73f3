"""DataFrame-to-DataFrame operators of the service."""
