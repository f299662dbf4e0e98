"""Writers: keyed messages, landed JSON Lines, dead letters, report Parquet."""
