"""Sources and sinks: Parquet tables, CSV catalog files, Kafka topics and JDBC tables."""
