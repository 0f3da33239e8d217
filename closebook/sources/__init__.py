"""Data sources and sinks: warehouse tables, workbooks, text extracts and stores."""
