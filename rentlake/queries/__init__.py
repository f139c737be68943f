"""Ready-made queries: functions of a session and a folder holding the input tables as `<name>.parquet`."""
