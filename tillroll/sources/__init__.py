"""Sources and sinks: delivered CSV files, columnar staging, the partitioned
warehouse tables and relational databases over JDBC."""
