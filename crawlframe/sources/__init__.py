"""Sources and sinks: input tables, stored fetches and their snapshots, record writers."""
