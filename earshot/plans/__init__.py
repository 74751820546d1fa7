"""Jobs that modify warehouse tables: full refresh, incremental loads, merges and repairs."""
