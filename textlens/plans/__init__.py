"""Job definitions: functions `(spark, data_dir, config) -> DataFrame` that connect operators to the input and store."""
