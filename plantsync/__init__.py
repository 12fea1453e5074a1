"""plantsync: Spark jobs that keep a plant's reporting tables in step with its ERP extracts."""
