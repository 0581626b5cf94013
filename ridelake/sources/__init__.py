"""Landing reads, zipped archives and failure-safe table writes."""
