"""Order-event streams: decoding, encoding, live counts, ingestion, publishing."""
