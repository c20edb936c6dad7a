"""Sources and sinks: landed tables, remote services, link files, the archive and its snapshots."""
