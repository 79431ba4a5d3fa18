"""Sources and sinks: whole-file scans and stage tables read or written as streams."""
