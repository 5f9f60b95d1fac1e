"""Table schemas, readers, the snapshot store and progress marks."""
