"""WARC 1.1 archives stored as seekable Zstandard bundles, with an index that maps record ids to their locations."""
