"""Raw-table sources and sinks: selection, snapshots, loads, validation, page extraction."""
