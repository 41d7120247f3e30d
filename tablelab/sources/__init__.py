"""Table loading, upload parsing, hand-entered sheets and file sinks."""
