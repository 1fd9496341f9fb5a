"""Table writers. Every write is a Spark job over DataFrames; reruns repair crashes."""
