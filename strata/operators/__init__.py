"""DataFrame -> DataFrame building blocks of the transformation layer."""
