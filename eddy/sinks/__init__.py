"""Writers: text and delimited files, counted exports, JDBC upserts, list pushes, topics."""
