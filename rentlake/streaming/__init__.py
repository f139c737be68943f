"""Structured Streaming jobs whose results are independent of arrival delays, redelivery and batch boundaries."""
