"""DataFrame -> DataFrame building blocks of the analyses."""
