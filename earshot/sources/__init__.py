"""Raw file readers and warehouse table I/O."""
