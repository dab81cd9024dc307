"""DataFrame -> DataFrame building blocks of the delivery jobs."""
