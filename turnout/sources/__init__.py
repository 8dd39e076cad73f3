"""Scans, document decoders and file sinks."""
