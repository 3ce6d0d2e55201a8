"""Readers of the landed tables, decoders of their JSON payloads, and sinks."""
