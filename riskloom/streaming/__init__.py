"""Structured Streaming jobs over the scoring-request and repayment feeds."""
