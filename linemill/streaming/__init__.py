"""Incremental jobs: Structured Streaming over folders where text files arrive, and tables
merged in place batch by batch."""
