"""Sources and sinks: landed CSV exports in, typed tables, rejects, audits and CSV exports out."""
