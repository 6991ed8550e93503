"""Sources and sinks: input tables, page directories, output tables, databases and graph files."""
