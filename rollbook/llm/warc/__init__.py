"""Web archives in the WARC format (ISO 28500), uncompressed or with per-record gzip compression."""
