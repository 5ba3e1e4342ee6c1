"""Writers for report outputs: count files, snapshots, the parsed-log table and JDBC tables."""
