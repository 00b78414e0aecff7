"""DataFrame -> DataFrame building blocks of the credit-risk jobs."""
