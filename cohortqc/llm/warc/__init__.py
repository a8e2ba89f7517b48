"""Web archive (WARC 1.1) support, including revisits, segmented records and chunked HTTP bodies."""
